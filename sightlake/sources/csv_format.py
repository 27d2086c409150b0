"""The CSV dialect for files written by this library, which round-trips all strings losslessly.

Spark's defaults would trim spaces, treat a backslash as an escape and rewrite quoted line breaks.
External files are read by ``csv_files``.
"""

import uuid

WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Spark cannot split multiline CSV files, so cap each file at a size that one task can read.
    "maxRecordsPerFile": "500000",
}

# Null is written as an empty field and an empty string as "". Spark's parser only distinguishes them
# when it has a separate null sentinel, so use a random value that does not occur in any file.
READ_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "nullValue": uuid.uuid4().hex,
}
