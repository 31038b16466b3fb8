"""Identify the language of texts with a string kernel.

Two texts are alike as far as they share runs of one to three letters, however
often each occurs (a blended-spectrum presence kernel, cosine-normalised).  A
sample of labelled texts is compared with a smaller set of landmark texts
(Nystroem), and one ridge regression per language learns from that to give 1
for its own texts and 0 for others.

The landmarks and weights fold into one matrix over the runs, so a batch of
texts is scored by a single matrix product.  Whole texts are read.

The scores of a text add up to 1, so they tell languages apart but not whether
a text is in any of them.  For that, the share of a text's runs of three that
are common in a language is compared with the same share of the texts that the
language was learnt from.

Rows: a null text, or one without a letter, is ``und`` with score 0.  Labels
that are null teach nothing.  Repeated rows are scored alike.  An empty table
gives an empty result; without any labelled text every language is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"

_BLOCK = 1 << 20
_SIZES = (1, 2, 3)
_STARTS = (0, 1 << 6, (1 << 6) + (1 << 12))
_RUNS = (1 << 6) + (1 << 12) + (1 << 18)


def _symbols() -> np.ndarray:
    """Bytes of UTF-8 as 64 symbols: letters without case, the bytes of other
    letters folded onto the rest, everything else a gap."""
    table = np.zeros(256, np.int32)
    for i in range(26):
        table[[ord("a") + i, ord("A") + i]] = 1 + i
    table[128:] = 27 + np.arange(128) % 37
    return table


_SYMBOL = _symbols()


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def runs_present(text: str) -> np.ndarray:
    """Which runs of one to three symbols the text holds."""
    seen = np.zeros(_RUNS, bool)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    for at in range(0, data.size, _BLOCK):
        codes = own = _SYMBOL[data[at : at + _BLOCK + max(_SIZES) - 1]]
        seen[codes] = True
        for size, start in zip(_SIZES[1:], _STARTS[1:], strict=True):
            codes = (codes[:-1] << 6) | own[size - 1 :]
            seen[start + codes] = True
    return seen


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    runs: np.ndarray  # the runs that any landmark holds
    weights: np.ndarray  # per run and language
    offsets: np.ndarray  # per language
    common: np.ndarray  # per language, which runs of three are common
    least: np.ndarray  # per language, the share of common runs that its texts have


def _share(common: np.ndarray) -> np.ndarray:
    """Share of common runs; ten are granted, so that a word or two decide nothing."""
    return (np.count_nonzero(common, axis=-1) + 10) / (common.shape[-1] + 10)


def _common_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, float]:
    """Runs of three in at least a hundredth of the texts, and a share of them
    that nearly every text exceeds by far, measured without the text's own runs."""
    threes = [t[np.searchsorted(t, _STARTS[-1]) :] - _STARTS[-1] for t in texts]
    counts = np.bincount(np.concatenate(threes), minlength=_RUNS - _STARTS[-1])
    often = max(1, len(texts) // 100)
    return counts >= often, 0.8 * float(np.quantile([_share(counts[t] > often) for t in threes], 0.01))


def fit(texts: list[np.ndarray], labels: list[str], landmarks: int = 200, ridge: float = 1e-2) -> LanguageModel:
    """Learn from texts given as the indices of their runs."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.empty(0, np.int64), np.empty((0, 0)), np.empty(0), np.empty((0, 0), bool), np.empty(0))
    every = max(1, len(texts) // landmarks)
    runs = np.unique(np.concatenate([*texts[::every], np.empty(0, np.int64)]))
    present = np.zeros((len(texts), runs.size))
    for row, own in zip(present, texts, strict=True):
        row[np.isin(runs, own, assume_unique=True)] = 1 / np.sqrt(max(1, len(own)))
    marks = present[::every]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    good = values > 1e-6 * values.max(initial=1e-12)
    root = vectors[:, good] / np.sqrt(values[good])
    features = (present @ marks.T) @ root
    targets = np.array([[x == k for k in languages] for x in labels], float)
    center, mean = features.mean(axis=0), targets.mean(axis=0)
    left = features - center
    solved = np.linalg.solve(left.T @ left + ridge * np.eye(left.shape[1]), left.T @ (targets - mean))
    common, least = zip(*[_common_runs([t for t, x in zip(texts, labels, strict=True) if x == k]) for k in languages], strict=True)
    return LanguageModel(
        languages, runs, (marks.T @ (root @ solved)).astype(np.float32), mean - center @ solved,
        np.array(common), np.array(least),
    )


def sample_texts(docs: DataFrame, text: Column, label: Column, per_language: int) -> DataFrame:
    """Up to ``per_language`` different texts of each label, chosen by a hash of the text."""
    order = Window.partitionBy("label").orderBy("draw")
    chosen = (
        docs.select(label.alias("label"), F.xxhash64(text, F.lit(7)).alias("draw"))
        .where(F.col("label").isNotNull())
        .distinct()  # copies don't take the place of other texts
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= per_language)
        .select("label", "draw")
    )
    return (
        docs.select(label.alias("label"), F.xxhash64(text, F.lit(7)).alias("draw"), text.alias("text"))
        .join(F.broadcast(chosen), ["label", "draw"])  # a row per sampled text at most
        .dropDuplicates(["label", "draw"])
        .select("label", "text")
    )


def _present_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [np.flatnonzero(runs_present(t or "")).astype(np.int32) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(runs, pa.list_(pa.int32()))], ["label", "runs"]
        )


def learn_languages(
    docs: DataFrame, text_col: str = "text", label_col: str = "lang", per_language: int = 400
) -> LanguageModel:
    """Fit on at most ``per_language`` labelled texts of each language."""
    sample = sample_texts(docs.where(F.col(text_col).isNotNull()), F.col(text_col), F.col(label_col), per_language)
    rows = sample.mapInArrow(_present_runs, "label string, runs array<int>").collect()
    rows.sort(key=lambda r: (r["runs"], r["label"]))
    return fit([np.array(r["runs"], np.int64) for r in rows], [r["label"] for r in rows])


def predict(model: LanguageModel, texts: list[str | None], batch: int = 64) -> list[tuple[str, float]]:
    """The best language of each text and its score between 0 and 1."""
    out: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
    known = [i for i, t in enumerate(texts) if t and model.languages and has_letter(t)]
    for at in range(0, len(known), batch):
        own = known[at : at + batch]
        present = np.zeros((len(own), model.runs.size), np.float32)
        norms = np.ones(len(own))
        for row, i in enumerate(own):
            seen = runs_present(texts[i])
            present[row] = seen[model.runs]
            norms[row] = np.sqrt(np.count_nonzero(seen))
        scores = (present @ model.weights) / norms[:, None] + model.offsets
        for i, best, score in zip(own, scores.argmax(axis=1), scores.max(axis=1), strict=True):
            out[i] = (model.languages[best], float(min(1.0, max(0.0, score))))
    return out


def in_known_language(model: LanguageModel, text: str | None) -> bool:
    """Whether the text has letters and is like those of a language of the
    model; without any language, letters are enough."""
    if not text or not has_letter(text):
        return False
    own = np.flatnonzero(runs_present(text)[_STARTS[-1] :])
    return not model.languages or bool((_share(model.common[:, own]) >= model.least).any())


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", language_col: str = "lang_pred", score_col: str = "score"
) -> DataFrame:
    """``docs`` with the predicted language and its score added."""
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    text = f"c{names.index(text_col)}"
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of runs and languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = predict(shared.value, batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    out = plain.mapInArrow(run, plain.schema.simpleString()[7:-1] + ",lang_pred:string,score:double")
    return out.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(names)],
        F.col("lang_pred").alias(language_col), F.col("score").alias(score_col),
    )


def keep_known_languages(
    docs: DataFrame, text_col: str = "text", label_col: str = "lang", languages: Sequence[str] | None = None
) -> DataFrame:
    """The rows of ``docs`` whose text is in one of ``languages``, or of all the
    labelled ones; without any labels, all rows with letters."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(docs, text_col, label_col))
    at = docs.columns.index(text_col)

    def kept(texts: list[str | None]) -> list[bool]:
        model = shared.value
        known = [in_known_language(model, t) for t in texts]
        if languages is None or not model.languages:
            return known
        return [k and best in languages for k, (best, _) in zip(known, predict(model, texts), strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(kept(batch.column(at).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
