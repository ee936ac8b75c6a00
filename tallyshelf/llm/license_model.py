"""Train the licence classifier: sparse logistic regression on word unigrams and bigrams.

The training set is small and bounded, so training runs in numpy. Positive examples are licence
names in common notice templates, with words randomly masked and corpus text added as context.
Negative examples (class ``unknown``) are corpus paragraphs, hard negatives and the same templates
with other names. All words outside the notice vocabulary map to one out-of-vocabulary token, so an
unrecognised name counts against a family through the bigrams it forms.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice, pairwise, product

import numpy as np

from tallyshelf.llm.license_notices import (
    NAME_TEMPLATES,
    HARD_NEGATIVES,
    LICENSE_NAMES,
    NOTICES,
    OTHER_NAMES,
    VERSIONS,
)

UNKNOWN = "unknown"
OOV_TOKEN = "?"

_FAMILIES = [UNKNOWN, *(LICENSE_NAMES | NOTICES)]
_NAMINGS_PER_FRAME, _VARIANTS = 8, 24
_STEPS, _PENALTY = 250, 5e-5

# A corpus paragraph that matches at least this fraction of a template may be a real notice, so it
# is excluded from training.
_SUSPICIOUS_SHARE = 0.5


@dataclass(frozen=True)
class LicenseModel:
    """A trained licence classifier. Class 0 is ``unknown``.

    ``weights`` has one row per n-gram, and each template lists the row indices of its n-grams.
    An n-gram's ``rarity`` decreases with the number of families whose templates contain it.
    """

    families: list[str]
    grams: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    templates: list[list[list[int]]]
    rarity: np.ndarray


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def family_templates(family: str) -> list[str]:
    """Return each name template filled with each of the family's names, plus its notices."""
    pairs = product(NAME_TEMPLATES, LICENSE_NAMES.get(family, ()))
    rendered = (template.format(name=name, version="") for template, name in pairs)
    return [*rendered, *NOTICES.get(family, ())]


def train_license_model(paragraphs: Sequence[str]) -> LicenseModel:
    """Fit and calibrate the classifier, using ``paragraphs`` of the target corpus as negatives.

    Calibration uses an initial fit with a quarter of the templates and paragraphs held out.
    """
    tokenized = [
        [words_of(text) for text in family_templates(family)] for family in _FAMILIES
    ]
    family_counts = Counter(
        gram
        for texts in tokenized
        for gram in {g for words in texts for g in _grams(words)}
    )
    vocab = {gram for gram in family_counts if " " not in gram}.union(
        *map(words_of, VERSIONS)
    )
    oov_bigrams = (
        bigram for word in vocab for bigram in _grams([OOV_TOKEN, word, OOV_TOKEN])[3:]
    )
    grams = {
        gram: row
        for row, gram in enumerate(sorted({*family_counts, *vocab, *oov_bigrams}))
    }
    rarity = np.array(
        [1 / family_counts.get(gram, len(_FAMILIES)) for gram in grams], np.float32
    )

    def vectorize(examples: Sequence[list[str]]) -> np.ndarray:
        features = np.zeros((len(examples), len(grams)), np.float32)
        for row, words in zip(features, examples):
            tokens = [word if word in vocab else OOV_TOKEN for word in words]
            row[[grams[gram] for gram in _grams(tokens) if gram in grams]] = 1
        return features

    templates = [
        [np.flatnonzero(row).tolist() for row in vectorize(texts)]
        for texts in tokenized
    ]
    weighted = vectorize([words for texts in tokenized for words in texts]) * rarity
    negatives = [[], *map(words_of, paragraphs)]
    overlaps = (vectorize(negatives) @ weighted.T / weighted.sum(axis=1)).max(axis=1)
    negatives = [
        words
        for words, overlap in zip(negatives, overlaps)
        if overlap < _SUSPICIOUS_SHARE
    ]

    examples, labels, group_ids = zip(*_generate_examples(negatives))
    features, labels, holdout = (
        vectorize(examples),
        np.array(labels),
        np.array(group_ids) % 4 == 3,
    )
    weights, bias = _fit(features[~holdout], labels[~holdout], len(_FAMILIES))
    scale, shift = _fit_calibration(features[holdout] @ weights + bias, labels[holdout])
    weights, bias = (
        scale * params for params in _fit(features, labels, len(_FAMILIES))
    )
    bias[0] += shift
    return LicenseModel(_FAMILIES, grams, weights, bias, templates, rarity)


def _grams(words: list[str]) -> list[str]:
    return [*words, *map(" ".join, pairwise(words))]


def _generate_examples(
    negatives: list[list[str]],
) -> Iterator[tuple[list[str], int, int]]:
    """Yield each example's words, label and group id for the holdout split.

    Augmentation masks words at random, but never those of a licence name.
    """
    rng = np.random.default_rng(0)

    def augment(text: str, name: str = "") -> list[str]:
        mask_rate = 0.1 * rng.integers(3)
        protected = {"license", "licensed", *words_of(name)}
        masked = [
            w if w in protected or rng.random() >= mask_rate else ""
            for w in words_of(text)
        ]
        context = [[], [""] * 4, negatives[rng.integers(len(negatives))]][
            rng.integers(3)
        ]
        pos = rng.integers(len(context) + 1)
        return [*context[:pos], *masked, *context[pos:]]

    for group_id, words in enumerate(negatives):
        yield words, 0, group_id
    for label, family in enumerate(_FAMILIES):
        names = LICENSE_NAMES.get(family, ()) if label else OTHER_NAMES * 3
        oversampled_names = islice(cycle(names), max(len(names), _NAMINGS_PER_FRAME))
        for (group_id, template), name in product(
            enumerate(NAME_TEMPLATES), oversampled_names
        ):
            version = VERSIONS[rng.integers(len(VERSIONS))]
            yield augment(
                template.format(name=name, version=version), name
            ), label, group_id
        for text in (NOTICES.get(family, ()) if label else HARD_NEGATIVES) * _VARIANTS:
            yield augment(text, text if len(words_of(text)) < 5 else ""), label, 0
        # A single word of a licence name in running text is not evidence of that licence.
        for word in sorted({word for name in names for word in words_of(name)}) * 2:
            yield augment(f"other {word} words", word), 0, 0


def _fit(
    features: np.ndarray, labels: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L1-regularised multinomial regression by accelerated proximal gradient descent."""
    mean = features.mean(axis=0)
    centered = np.column_stack([features - mean, np.ones(len(features), np.float32)])
    step_size = 2 * len(features) / float(np.linalg.eigvalsh(centered.T @ centered)[-1])
    targets = np.eye(n_classes, dtype=np.float32)[labels]
    weights = lookahead = np.zeros((centered.shape[1], n_classes), np.float32)
    for step in range(_STEPS):
        errors = np.exp(_log_softmax(centered @ lookahead)) - targets
        updated = lookahead - step_size / len(labels) * (centered.T @ errors)
        updated[:-1] -= np.clip(
            updated[:-1], -step_size * _PENALTY, step_size * _PENALTY
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights[:-1], weights[-1] - mean @ weights[:-1]


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and ``unknown`` shift that minimise held-out log loss."""
    is_unknown = np.arange(logits.shape[1]) == 0

    def loss(params: tuple[float, float]) -> float:
        calibrated = _log_softmax(params[0] * logits + params[1] * is_unknown)
        return -calibrated[np.arange(len(labels)), labels].mean()

    return min(product(np.geomspace(0.5, 4, 13), np.linspace(-4, 4, 17)), key=loss)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
