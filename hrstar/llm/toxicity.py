"""Toxicity scores from a weighted lexicon."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrstar.llm.sampling import bounded_sample

SAMPLE_DOCUMENTS = 10_000
LEXICON_SIZE = 5_000
STEMS = range(3, 9)  # letters of the word beginnings that the lexicon may hold
HARMLESS_TEXTS = 5  # clean texts that must hold a phrase before it counts as harmless

# Letters and signs that stand in for Latin letters.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ԁ": "d", "һ": "h", "ј": "j",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
}
# Harmless phrases that hold a word which is rude elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "stupid mistake of mine")


class _Folding(dict):
    """Maps code points for ``str.translate``, learning each as it turns up."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        if letter not in LOOKALIKES and ord(letter) > 0xFF00:  # full-width and styled letters
            letter = unicodedata.normalize("NFKC", letter).lower()
        letter = LOOKALIKES.get(letter, letter)
        self[code] = letter if letter.isalpha() or unicodedata.category(letter[0]) == "Mn" else " "
        return self[code]


_FOLDING = _Folding()


def folded_words(text: str | None) -> list[str]:
    """The text's words in lower case, with look-alikes as the letters they stand for."""
    return (text or "").lower().translate(_FOLDING).split()


@dataclass
class ToxicityModel:
    """Weights of word beginnings, phrases to pass over, and the calibration of scores."""

    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    slope: np.ndarray = field(default_factory=lambda: np.array([-4.0, 2.0, -0.5]))

    def matcher(self):
        """An Aho-Corasick automaton over word beginnings and exception phrases."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            automaton.add_word(f" {stem}", (len(stem), weight))
        for phrase in self.exceptions:
            if words := " ".join(folded_words(phrase)):
                automaton.add_word(f" {words} ", (len(words), None))
        if len(automaton):
            automaton.make_automaton()
        return automaton

    def features(self, automaton, text: str | None) -> tuple[float, float]:
        """The weight of the matched words, and the number of words."""
        words = folded_words(text)
        if not len(automaton):
            return 0.0, float(len(words))
        best: dict[int, float] = {}
        excused: set[int] = set()
        for end, (length, weight) in automaton.iter(f" {' '.join(words)} "):
            if weight is None:
                excused.update(range(end - length, end))
            else:
                start = end - length + 1
                best[start] = max(weight, best.get(start, 0.0))
        total = sum(w for at, w in best.items() if at not in excused)
        return total, float(len(words))


def _inputs(found: np.ndarray) -> np.ndarray:
    """Model inputs: the matched weight, and the same for each word of the text."""
    total, words = found[:, 0], found[:, 1]
    return np.column_stack([np.ones(len(found)), np.log1p(total), np.log1p(100 * total / (words + 20))])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.02) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.diag([0.0, *[1.0] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + penalty + 1e-6 * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return w


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold a word with each beginning; "" counts them all."""
    counts: Counter = Counter()
    for batch in batches:
        for text, label in zip(*(c.to_pylist() for c in batch.columns)):
            words = set(folded_words(text))
            counts.update((stem, label) for stem in {w[:n] for w in words for n in STEMS if len(w) >= n} | {""})
    rows = [(stem, label, n) for (stem, label), n in counts.items()]
    for at in range(0, len(rows), 100_000):
        stems, labels, numbers = zip(*rows[at : at + 100_000])
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems), pa.array(labels, pa.int32()), pa.array(numbers, pa.int64())], ["stem", "label", "n"]
        )


def _phrase_counts(model: ToxicityModel):
    """Documents of each label that hold each two-word phrase with a lexicon word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                words = folded_words(text)
                known = [any(w[:n] in model.weights for n in STEMS) for w in words]
                pairs = zip(words, words[1:], known, known[1:])
                counts.update((phrase, label) for phrase in {f"{a} {b}" for a, b, x, y in pairs if x or y})
        phrases, labels = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(phrases, pa.string()), pa.array(labels, pa.int32()), pa.array(counts.values(), pa.int64())],
            ["phrase", "label", "n"],
        )

    return count


def harmless_phrases(sample: DataFrame, model: ToxicityModel, toxic: int, clean: int, most: int) -> list[str]:
    """Two-word phrases with a lexicon word that clean texts hold clearly more often than toxic ones.

    ``sample`` has a text and its ``label``; ``toxic`` and ``clean`` are its
    numbers of texts.  At most ``most`` phrases, the most frequent, are given.
    """
    counts = sample.mapInArrow(_phrase_counts(model), "phrase string, label int, n long").groupBy("phrase").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"),
    )
    rarer = (F.col("toxic") + 1) / toxic < F.col("clean") / clean / 2
    found = counts.where((F.col("clean") >= HARMLESS_TEXTS) & rarer).orderBy(F.desc("clean"), "phrase")
    return [r["phrase"] for r in found.limit(most).collect()]


def fit_toxicity_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample_documents: int = SAMPLE_DOCUMENTS, lexicon_size: int = LEXICON_SIZE,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> ToxicityModel:
    """Learn a lexicon from labelled texts, about ``sample_documents`` of them.

    A word beginning enters with the logarithm of how much more often toxic
    texts hold it than others; a longer one only where it says clearly more
    than its own beginning.  Phrases in which clean texts use lexicon words
    join the given ``exceptions``.  Rows without a label teach nothing.
    """
    sample = bounded_sample(labelled.where(F.col(label_col).isin(0, 1)), sample_documents, id_col)
    sample = sample.select(text_col, F.col(label_col).cast("int").alias("label"))
    counts = sample.mapInArrow(_stem_counts, "stem string, label int, n long").groupBy("stem").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"),
    )
    whole = counts.where("stem = ''").first()
    if whole is None or not whole["toxic"] or not whole["clean"]:
        return ToxicityModel({}, exceptions, np.array([-4.0, 0.0, 0.0]))
    weight = F.log((F.col("toxic") + 0.1) / (whole["toxic"] + 0.2)) - F.log((F.col("clean") + 0.1) / (whole["clean"] + 0.2))
    # What a chance find in a few texts says is worth less.
    worth = weight * F.col("toxic") / (F.col("toxic") + 2)
    rows = (
        counts.where("stem != '' and toxic >= 2").withColumn("weight", worth).where("weight > 1")
        .orderBy(F.desc("weight"), "stem").limit(lexicon_size).collect()
    )
    weights: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: (len(r["stem"]), r["stem"])):
        stem = row["stem"]
        if row["weight"] > 0.3 + max((weights.get(stem[:n], 0.0) for n in range(len(stem))), default=0.0):
            weights[stem] = row["weight"]

    model = ToxicityModel(weights, exceptions)
    learned = harmless_phrases(sample, model, whole["toxic"], whole["clean"], lexicon_size)
    model.exceptions = (*exceptions, *learned)
    rows = score_toxicity(sample, model, "label", text_col).select("label", "weight", "words").collect()
    found = np.array([tuple(r) for r in rows], float)
    model.slope = _logistic(_inputs(found[:, 1:]), found[:, 0])
    return model


def toxicity_columns(model: ToxicityModel, text_col: str = "text") -> dict[str, Column]:
    """Columns that score each whole text: ``score`` from 0 to 1 and the matched ``weight`` and ``words``."""

    @F.arrow_udf("struct<weight: double, words: double>")
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = model.matcher()
        for texts in batches:
            found = [model.features(automaton, text.as_py()) for text in texts]
            weights, words = (pa.array([f[i] for f in found], pa.float64()) for i in (0, 1))
            yield pa.StructArray.from_arrays([weights, words], ["weight", "words"])

    found = match(text_col)
    inputs = [F.lit(1.0), F.log1p(found["weight"]), F.log1p(100 * found["weight"] / (found["words"] + 20))]
    linear = sum((float(w) * x for w, x in zip(model.slope, inputs)), F.lit(0.0))
    return {"score": 1 / (1 + F.exp(-linear)), "weight": found["weight"], "words": found["words"]}


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id, ``score``, ``weight`` and ``words`` of each whole text.

    NULL and empty texts match nothing and get the lowest score.
    """
    return docs.select(id_col, *(c.alias(name) for name, c in toxicity_columns(model, text_col).items()))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``; their columns stay as they are."""
    return docs.where(toxicity_columns(model, text_col)["score"] < limit)
