"""Language identification: the family first, then the languages within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrstar.llm.sampling import bounded_sample

FEATURES = 2048
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"

# Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "ne", "pa", "gu"),
    "semitic": ("ar", "he", "mt"),
}


def family_of(language: str) -> str:
    code = language.lower().split("-")[0].split("_")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes), language)


def letter_features(text: str | None) -> np.ndarray | None:
    """Hashed counts of the text's letter triples, scaled to length 1; None without letters.

    Everything but letters counts as a gap between words, and runs of gaps as one.
    """
    if not text:
        return None
    letters = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    plain = letters < 128
    gap = plain & ((letters < 97) | (letters > 122))
    rest = np.flatnonzero(~plain)
    gap[rest] = [not chr(c).isalpha() for c in letters[rest]] if len(rest) < 64 else _gaps(letters[rest])
    if gap.all():
        return None
    letters = np.where(gap, 32, letters)
    keep = np.ones(len(letters), bool)
    keep[1:] = ~(gap[1:] & gap[:-1])
    letters = np.concatenate([[32], letters[keep], [32]]).astype(np.uint32)
    triples = letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA6B) ^ letters[2:] * np.uint32(0xC2B2AE35)
    triples ^= triples >> np.uint32(15)
    triples *= np.uint32(0x2C1B3C6D)
    counts = np.bincount(triples >> np.uint32(21), minlength=FEATURES).astype(float)
    return counts / np.sqrt(counts @ counts)


def _gaps(letters: np.ndarray) -> np.ndarray:
    kinds, where = np.unique(letters, return_inverse=True)
    return np.array([not chr(c).isalpha() for c in kinds])[where]


@dataclass
class Separator:
    """One-versus-one linear machines between the classes of one level."""

    classes: list[str]
    pairs: np.ndarray  # (pair, 2): positions of the classes that a machine tells apart
    weights: np.ndarray
    bias: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[str, float]:
        """The class with most wins, then the greatest margin, and how sure that is."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.weights @ features + self.bias
        wins, total = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        for (first, second), margin in zip(self.pairs, margins):
            wins[first if margin > 0 else second] += 1
            total[first] += margin
            total[second] -= margin
        best = int(np.lexsort((total, wins))[-1])
        own = [m if a == best else -m for (a, b), m in zip(self.pairs, margins) if best in (a, b)]
        return self.classes[best], float(1 / (1 + np.exp(-3 * np.clip(min(own), -30, 30))))


def _fit(rows: DataFrame, column: str, classes: list[str]) -> Separator:
    pairs, weights, bias = [], [], []
    for first, second in combinations(range(len(classes)), 2):
        two = rows.where(F.col(column).isin(classes[first], classes[second]))
        labelled = two.select("features", (F.col(column) == classes[first]).cast("double").alias("label"))
        machine = LinearSVC(maxIter=20, regParam=1e-4, standardization=False, aggregationDepth=2).fit(labelled)
        pairs.append((first, second))
        weights.append(machine.coefficients.toArray())
        bias.append(machine.intercept)
    return Separator(classes, np.array(pairs).reshape(-1, 2), np.array(weights), np.array(bias))


@dataclass
class LanguageModel:
    """A separator of families, and one of languages for each family."""

    families: Separator | None
    languages: dict[str, Separator]

    def predict(self, text: str | None) -> tuple[str, float]:
        features = letter_features(text)
        if features is None or self.families is None:
            return UNKNOWN, 0.0
        family, sure = self.families.decide(features)
        language, surer = self.languages[family].decide(features)
        return language, sure * surer


def fit_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit the separators on about ``sample_per_language`` texts of each language.

    Rows without language or letters teach nothing.  Without any labelled
    text the model answers ``und``.
    """
    spark = labelled.sparkSession
    sample = bounded_sample(labelled.where(F.col(lang_col).isNotNull()), sample_per_language, id_col, lang_col)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, letter_features(text)) for text, lang in zip(*(c.to_pylist() for c in batch.columns))]
            found = [(lang, f) for lang, f in found if f is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.string()),
                 pa.array([family_of(x[0]) for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.list_(pa.float64()))],
                ["language", "family", "counts"],
            )

    rows = (
        sample.select(text_col, lang_col)
        .mapInArrow(featurise, "language string, family string, counts array<double>")
        .select("language", "family", array_to_vector("counts").alias("features"))
        .repartition(max(2, spark.sparkContext.defaultParallelism // 2))
        .persist()
    )
    known = sorted(r[0] for r in rows.select("language").distinct().collect())
    families = sorted({family_of(k) for k in known})
    if not known:
        rows.unpersist()
        return LanguageModel(None, {})
    model = LanguageModel(
        _fit(rows, "family", families),
        {f: _fit(rows, "language", [k for k in known if family_of(k) == f]) for f in families},
    )
    rows.unpersist()
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of each whole text: id, ``lang_pred`` and a ``score`` from 0 to 1.

    Texts that are NULL or have no letter give ``und`` with score 0.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [id_col, "lang_pred", "score"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")
