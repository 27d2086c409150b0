"""License notice templates, taken from the published license texts."""

# Common phrasings of a license notice.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {} License.",
    "Released under the {}.",
    "This project is distributed under the terms of the {}.",
    "Text is available under the {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# License names and identifiers by family.
FAMILY_NAMES = {
    "agpl": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
    ),
    "apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
    ),
    "bsd": (
        "BSD License",
        "BSD 3-Clause License",
        "Simplified BSD License",
        "BSD-2-Clause",
    ),
    "cc-by": (
        "Creative Commons Attribution 4.0 International",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial 4.0 International",
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives 4.0 International",
        "CC BY-ND 4.0",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike 4.0 International",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv3",
    ),
    "isc": ("ISC License", "ISC"),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "LGPL-2.1",
    ),
    "mit": ("MIT License", "MIT", "Expat License"),
    "mpl": ("Mozilla Public License", "Mozilla Public License, version 2.0", "MPL-2.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0-1.0", "Unlicense"),
}

# Characteristic sentences from each family's license texts and standard headers.
FAMILY_PASSAGES = {
    "agpl": (
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License "
        'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions "
        "and the following disclaimer.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the "
        "publisher.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Licenses outside the families above, used to train the unknown class.
OTHER_LICENSE_NAMES = (
    "Academic Free License",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Common Development and Distribution License",
    "Eclipse Public License",
    "European Union Public Licence",
    "Open Database License",
    "SIL Open Font License, Version 1.1",
    "Zlib",
)


def render_notices(names: tuple[str, ...]) -> list[str]:
    """Render every notice template for each license name."""
    return [template.format(name) for name in names for template in NOTICE_TEMPLATES]


def build_family_templates() -> dict[str, list[str]]:
    """Return the rendered notices and passages for each license family."""
    return {
        family: [
            *render_notices(FAMILY_NAMES.get(family, ())),
            *FAMILY_PASSAGES.get(family, ()),
        ]
        for family in sorted({*FAMILY_NAMES, *FAMILY_PASSAGES})
    }
