"""License notice detection using a paragraph classifier and template matching.

A multinomial logistic regression over sparse word n-grams classifies each paragraph as a license
family, an unknown license or ordinary prose. It is trained on augmented templates for the families
and a corpus sample for prose. Held-out examples calibrate its probabilities and the confidence
threshold below which a family is reported as unknown.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, get, left, lit, pmod, split, xxhash64

from sightlake.llm import license_templates
from sightlake.llm.ragged import Span
from sightlake.llm.texts import sanitized_text

UNKNOWN = "unknown"
NO_LICENSE = "none"

Words = list[str]
NGram = str | tuple[str, str]
Example = tuple[int, Words]

_WORD = re.compile(r"\w+")
_LINE = re.compile(r"[^\r\n]+")
# Sampled paragraphs that mention licensing are unreliable negative examples, so they are excluded.
_LICENSE_KEYWORDS = re.compile(
    r"licen[cs]|copyright|rights reserved|public domain|redistribut", re.IGNORECASE
)
_EXAMPLES_PER_CLASS = 400
# Minimum number of bigrams for a paragraph to fully match as an excerpt of a longer template.
_MIN_EXCERPT_LENGTH = 10
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "family": pa.string(),
        "predicted": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)
_NOTICES_SCHEMA = (
    "array<struct<start: long, end: long, family: string, predicted: string, "
    "probability: double, similarity: double>>"
)


@dataclass(frozen=True)
class LicenseModel:
    """Classifier parameters and template bigrams. Model size depends only on the templates."""

    classes: tuple[str, ...]
    vocabulary: dict[NGram, int]
    templates: dict[str, list[set[NGram]]]
    weights: np.ndarray | None = None
    intercepts: np.ndarray | None = None
    temperature: float = 1.0
    min_probability: float = 0.0

    def features(self, words: Words) -> list[int]:
        """Return the sorted indices of a paragraph's in-vocabulary unigrams and bigrams."""
        return sorted(set(map(self.vocabulary.get, _extract_ngrams(words))) - {None})

    def probabilities(self, paragraphs: Sequence[Words]) -> np.ndarray:
        """Return the calibrated class probabilities for each paragraph."""
        sums = [
            self.weights.take(self.features(words), axis=0).sum(axis=0)
            for words in paragraphs
        ]
        logits = (
            np.reshape(sums, (-1, len(self.classes))) + self.intercepts
        ) / self.temperature
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def similarity(self, words: Words, family: str) -> float:
        """Return the highest bigram containment, in either direction, against the family's templates."""
        bigrams = set(pairwise(words))
        size = max(len(bigrams), _MIN_EXCERPT_LENGTH)
        templates = self.templates.get(family, ())
        return max(
            (
                len(bigrams & template) / min(len(template), size)
                for template in templates
            ),
            default=0.0,
        )

    def continues(self, line: Words, next_line: Words) -> bool:
        """Return whether a known bigram spans the line break and the lines are not two complete notices."""
        if not line or not next_line or (line[-1], next_line[0]) not in self.vocabulary:
            return False
        return not (self._holds_template(line) and self._holds_template(next_line))

    def _holds_template(self, words: Words) -> bool:
        return any(
            map(set(pairwise(words)).issuperset, chain(*self.templates.values()))
        )


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    sample_size: int = 3000,
    seed: int = 0,
) -> LicenseModel:
    """Fit the classifier on the license family ``templates`` and a sample of the corpus.

    The sample contains at most ``sample_size`` distinct excerpts, each from a different document.
    Null and empty texts contribute no prose; without any, the model is trained on templates only.
    """
    templates = templates or license_templates.build_family_templates()
    tokenized = {
        family: list(map(_extract_words, texts)) for family, texts in templates.items()
    }
    bigrams = {
        family: [set(pairwise(words)) for words in texts if len(words) > 1]
        for family, texts in tokenized.items()
    }
    tokenized[UNKNOWN] = list(
        map(
            _extract_words,
            license_templates.render_notices(license_templates.OTHER_LICENSE_NAMES),
        )
    )
    ngrams = dict.fromkeys(
        ngram
        for words in chain(*tokenized.values())
        for ngram in _extract_ngrams(words)
    )
    model = LicenseModel(
        (NO_LICENSE, *tokenized), {ngram: i for i, ngram in enumerate(ngrams)}, bigrams
    )

    rng = random.Random(seed)
    prose = [
        _extract_words(text)
        for text in _sample_prose(docs, sample_size)
        if not _LICENSE_KEYWORDS.search(text)
    ]
    examples = list(_generate_examples(list(tokenized.values()), prose, rng))
    rng.shuffle(examples)
    n_held_out = len(examples) // 5
    return _calibrate_model(
        _fit_classifier(docs.sparkSession, model, examples[n_held_out:]),
        examples[:n_held_out],
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.75
) -> DataFrame:
    """Add or replace a ``licenses`` array column with the notices detected in each document.

    A paragraph is one line, or several lines when license text wraps across them. Each paragraph not
    classified as prose produces one element, in document order: the ``start`` and ``end`` code point
    offsets, the ``predicted`` class and its ``probability``, and the ``similarity`` to that family's
    templates. ``family`` is the prediction if both scores meet their thresholds, otherwise
    ``unknown``. Ties resolve to prose, then to the earlier family. Null or empty text produces an
    empty array. Text length is unlimited, and rows are scanned independently.
    """

    @arrow_udf(_NOTICES_SCHEMA)
    def detect_licenses(texts: pa.Array) -> pa.Array:
        notices = [
            list(_find_notices(text.as_py(), model, min_similarity)) for text in texts
        ]
        return pa.array(notices, pa.list_(_NOTICE_ARROW_TYPE))

    return docs.withColumn("licenses", detect_licenses(sanitized_text()))


def _find_notices(
    text: str, model: LicenseModel, min_similarity: float
) -> Iterator[tuple]:
    spans, paragraphs = _split_paragraphs(text, model)
    probabilities = model.probabilities(paragraphs)
    for i in np.flatnonzero(probabilities.argmax(axis=1)):
        predicted = model.classes[probabilities[i].argmax()]
        probability = probabilities[i].max()
        similarity = model.similarity(paragraphs[i], predicted)
        meets_thresholds = (
            probability >= model.min_probability and similarity >= min_similarity
        )
        family = predicted if meets_thresholds else UNKNOWN
        yield *spans[i], family, predicted, round(probability, 4), similarity


def _split_paragraphs(text: str, model: LicenseModel) -> tuple[list[Span], list[Words]]:
    """Return each paragraph's span and words. A blank line or trailing period ends a paragraph."""
    spans, paragraphs, pending_words = [], [], []
    for line in _LINE.finditer(text):
        words = _extract_words(line[0])
        if model.continues(pending_words, words) and text[
            spans[-1][1] : line.start()
        ] in ("\n", "\r\n"):
            spans[-1] = spans[-1][0], line.end()
            paragraphs[-1] += words
        else:
            spans.append(line.span())
            paragraphs.append(words)
        pending_words = [] if line[0].rstrip().endswith(".") else words
    return spans, paragraphs


def _extract_words(text: str) -> Words:
    return _WORD.findall(text.lower().replace("licenc", "licens"))


def _extract_ngrams(words: Words) -> Iterator[NGram]:
    return chain(words, pairwise(words))


def _sample_prose(
    docs: DataFrame, sample_size: int, excerpt_length: int = 2000
) -> list[str]:
    """Sample at most one line per document, shuffling only about ``2 * sample_size`` rows."""
    doc_hash = xxhash64("doc_id", sanitized_text())
    fraction = 2 * sample_size / max(docs.count(), 1)
    lines = split(sanitized_text(), r"[\r\n]+")
    line = left(
        get(lines, pmod(doc_hash, F.size(lines)).cast("int")), lit(excerpt_length)
    )
    sampled = (
        docs.filter(doc_hash / 2.0**64 + 0.5 <= fraction)
        .select(line.alias("line"))
        .distinct()
    )
    return [
        row.line for row in sampled.orderBy(xxhash64("line"), "line").take(sample_size)
    ]


def _generate_examples(
    templates: list[list[Words]], prose: list[Words], rng: random.Random
) -> Iterator[Example]:
    """Yield labeled examples: prose and random license words as negatives, then augmented templates."""
    word_pool = [
        word
        for words in chain(*templates)
        if len(words) > _MIN_EXCERPT_LENGTH
        for word in words
    ]
    for words in prose:
        yield 0, words
    for _ in range(2 * _EXAMPLES_PER_CLASS):
        sampled_words = rng.sample(word_pool, min(len(word_pool), rng.randrange(12)))
        yield 0, [token for word in sampled_words for token in (word, "")]
    for label, texts in enumerate(templates, 1):
        for words in rng.choices(
            texts, [len(words) + 10 for words in texts], k=_EXAMPLES_PER_CLASS
        ):
            yield label, _augment_template(words, prose, rng)


def _augment_template(words: Words, prose: list[Words], rng: random.Random) -> Words:
    """Augment a template with random cropping, word dropout and insertion into prose."""
    if len(words) > 2 * _MIN_EXCERPT_LENGTH and rng.random() < 0.5:
        start = rng.randrange(len(words) - _MIN_EXCERPT_LENGTH)
        words = words[start : start + _MIN_EXCERPT_LENGTH + 4]
    if len(words) > _MIN_EXCERPT_LENGTH and rng.random() < 0.3:
        drop_index = rng.randrange(len(words))
        words = [*words[:drop_index], "", *words[drop_index + 1 :]]
    if prose and rng.random() < 0.3:
        context = rng.choice(prose)
        insert_index = rng.randint(0, len(context))
        words = [*context[:insert_index], *words, *context[insert_index:]]
    return words


def _fit_classifier(
    spark: SparkSession, model: LicenseModel, examples: list[Example]
) -> LicenseModel:
    rows = [
        (
            float(label),
            Vectors.sparse(
                len(model.vocabulary), dict.fromkeys(model.features(words), 1.0)
            ),
        )
        for label, words in examples
    ]
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    lr_model = estimator.fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(2)
    )
    weights = np.ascontiguousarray(lr_model.coefficientMatrix.toArray().T)
    return replace(
        model, weights=weights, intercepts=lr_model.interceptVector.toArray()
    )


def _calibrate_model(
    model: LicenseModel, held_out: list[Example], reject_rate: float = 0.01
) -> LicenseModel:
    """Fit a maximum-likelihood temperature and a threshold rejecting ``reject_rate`` of true positives."""
    labels = np.array([label for label, _ in held_out])
    paragraphs = [words for _, words in held_out]
    logits = np.log(model.probabilities(paragraphs))

    def true_class_probs(temperature: float) -> np.ndarray:
        exp_logits = np.exp(logits / temperature)
        return exp_logits[np.arange(len(labels)), labels] / exp_logits.sum(axis=1)

    temperature = max(
        np.geomspace(0.25, 4, 33),
        key=lambda value: np.log(true_class_probs(value)).sum(),
    )
    is_true_positive = (logits.argmax(axis=1) == labels) & (labels > 0)
    threshold = np.quantile(
        true_class_probs(temperature)[is_true_positive], reject_rate
    )
    return replace(
        model, temperature=float(temperature), min_probability=float(threshold)
    )
