"""Language of whole texts, with the spans of mixed-language ones.

A word's script narrows the languages it can belong to, letter trigrams
score the word in each of them, and the Viterbi path over all words, with
a penalty for every switch, labels the spans.  The language with the most
letters names the text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Documents per language that the scores are learned from, about.
TRAINING_DOCUMENTS = 2_000
SWITCH_PENALTY = 12.0

# First code points of scripts, each up to the next entry.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0700: "other", 0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "gurmukhi", 0x0A80: "gujarati", 0x0B00: "oriya",
    0x0B80: "tamil", 0x0C00: "telugu", 0x0C80: "kannada", 0x0D00: "malayalam", 0x0D80: "sinhala", 0x0E00: "thai",
    0x0E80: "lao", 0x0F00: "tibetan", 0x1000: "burmese", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "ethiopic",
    0x1380: "other", 0x1780: "khmer", 0x1800: "mongolian", 0x18B0: "other", 0x1E00: "latin", 0x1F00: "greek",
    0x2000: "other", 0x3040: "kana", 0x3100: "other", 0x3400: "han", 0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other",
    0xF900: "han", 0xFB00: "latin", 0xFB10: "other", 0x20000: "han", 0x32000: "other",
}
_SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
_SLOTS = 1 << 16
_BLOCK = 1 << 20
_CELLS = 1 << 24


_TABLES: dict[str, np.ndarray] = {}
_MARK = 128


def _letters() -> np.ndarray:
    """Script number from 1 of every letter, 128 more for marks, 0 for other characters; made once a process."""
    if "letters" in _TABLES:
        return _TABLES["letters"]
    table = np.zeros(0x110000, dtype=np.uint8)
    starts = [*SCRIPT_STARTS, 0x110000]
    for a, b in zip(starts, starts[1:]):
        table[a:b] = _SCRIPTS.index(SCRIPT_STARTS[a]) + 1
    kind = np.fromiter((ord(unicodedata.category(chr(i))[0]) for i in range(0x110000)), dtype=np.uint8, count=0x110000)
    _TABLES["letters"] = np.where(kind == ord("L"), table, np.where(kind == ord("M"), table + _MARK, 0)).astype(np.uint8)
    return _TABLES["letters"]


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram slot of every letter, first letter and script of every word; marks without a letter are no word."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    script = _letters()[points]
    at = np.flatnonzero(script)
    if not len(at):
        return at, at, at
    marks = script[at] >= _MARK
    if marks.any():
        first = np.flatnonzero(np.concatenate(([True], np.diff(at) > 1)))
        at = at[np.repeat(~np.logical_and.reduceat(marks, first), np.diff(np.append(first, len(at))))]
        script = script % _MARK
        if not len(at):
            return at, at, at
    shown = np.zeros(len(points) + 2, dtype=np.uint32)
    shown[at + 1] = points[at]
    slots = shown[at] * np.uint32(0x9E3779B1) + shown[at + 1] * np.uint32(0x85EBCA6B) + shown[at + 2] * np.uint32(0xC2B2AE35)
    slots = (slots ^ (slots >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    first = np.flatnonzero(np.concatenate(([True], np.diff(at) > 1)))
    return slots, first, script[at[first]]


def _parts(text: str) -> Iterator[str]:
    """The text in parts that end at a space wherever one is near."""
    at = 0
    while at < len(text):
        end = at + _BLOCK
        if end < len(text):
            end = max(text.rfind(" ", at, end), text.rfind("\n", at, end), at) or end
            end = end if end > at else at + _BLOCK
        yield text[at:end]
        at = end


@dataclass
class LanguageModel:
    """Trigram scores by language, and the languages seen in each script."""

    languages: list[str]
    scores: np.ndarray  # slots x languages
    allowed: np.ndarray  # scripts + 1 x languages, 0 where a script is unknown to the language

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores and letters of every word of the texts, and the words before each text."""
        scores, letters, counts = [], [], []
        for text in texts:
            count = 0
            for part in _parts(text or ""):
                slots, first, script = _words(part)
                if len(slots):
                    known = self.allowed[script]
                    score = np.add.reduceat(self.scores[slots], first, axis=0)
                    scores.append(np.where(known.any(axis=1, keepdims=True), np.where(known, score, score - 100), 0))
                    letters.append(np.diff(np.append(first, len(slots))))
                    count += len(first)
            counts.append(count)
        none = np.zeros((0, len(self.languages)), dtype=np.float32)
        return np.concatenate([none, *scores]), np.concatenate([np.zeros(0, int), *letters]), np.cumsum([0, *counts])

    def path(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Language of each word on every text's best path; texts advance together."""
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = starts[:-1][order], lengths[order]
        steps = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts longer than t
        best = np.zeros((len(order), len(self.languages)), dtype=np.float64)
        source = np.zeros(scores.shape, dtype=np.uint16)
        stay = np.arange(len(self.languages), dtype=np.uint16)
        for t in range(steps):
            rows, now = first[: active[t]] + t, best[: active[t]]
            top = now.argmax(axis=1)
            switched = now[np.arange(len(now)), top] - SWITCH_PENALTY
            source[rows] = np.where(now >= switched[:, None], stay, top[:, None])
            best[: active[t]] = np.maximum(now, switched[:, None]) + scores[rows]
        label = np.zeros(len(scores), dtype=np.int64)
        current = best.argmax(axis=1)
        for t in range(steps - 1, -1, -1):
            rows = first[: active[t]] + t
            label[rows] = current[: active[t]]
            current[: active[t]] = source[rows, label[rows]]
        return label

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """Language, share of letters in it, and span languages and first words, per text."""
        size, rows, group = 0, [], []
        for text in texts:
            group.append(text)
            size += len(text or "") // 4 * len(self.languages)
            if size > _CELLS:
                rows += self._predict(group)
                size, group = 0, []
        rows += self._predict(group)
        return pd.DataFrame(rows, columns=["lang", "score", "span_langs", "span_starts"])

    def _predict(self, texts: list[str]) -> list[tuple]:
        scores, letters, starts = self.words(texts)
        labels = self.path(scores, starts)
        rows = []
        for a, b in zip(starts, starts[1:]):
            if a == b:
                rows.append((UNDETERMINED, 0.0, [], []))
                continue
            weight = np.bincount(labels[a:b], weights=letters[a:b], minlength=len(self.languages))
            spans = np.flatnonzero(np.concatenate(([True], np.diff(labels[a:b]) != 0)))
            names = [self.languages[i] for i in labels[a:b][spans]]
            rows.append((self.languages[int(weight.argmax())], float(weight.max() / weight.sum()), names, spans.tolist()))
        return rows


def fit_languages(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Learn from about ``per_language`` labelled documents of each language, chosen by hash.

    Returns None when no document has a language and letters.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = {r[0]: min(1.0, per_language / r[1]) for r in known.groupBy("lang").count().collect()}
    if not shares:
        return None
    share = F.map_from_arrays(F.array(*map(F.lit, shares)), F.array(*map(F.lit, shares.values())))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                own = counts.setdefault(lang, np.zeros(_SLOTS + len(_SCRIPTS) + 1, dtype=np.int64))
                for part in _parts(text):
                    slots, _, script = _words(part)
                    own += np.bincount(np.concatenate((slots, script.astype(np.int64) + _SLOTS)).astype(np.int64), minlength=len(own))
        for lang, own in counts.items():
            slot = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "slot": slot, "n": own[slot]})

    table = sample.mapInPandas(count, "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = table.toPandas()  # at most one row per language and slot
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    counts = np.zeros((_SLOTS + len(_SCRIPTS) + 1, len(languages)))
    counts[found["slot"], found["lang"].map(languages.index)] = found["n"]
    slots, scripts = counts[:_SLOTS], counts[_SLOTS:]
    logs = np.log((slots + 0.5) / (slots.sum(axis=0) + 0.5 * _SLOTS))
    # A script counts for a language that writes one word in a hundred in it.
    return LanguageModel(languages, (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32), scripts >= 0.01 * scripts.sum(axis=0).clip(1))


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct (lang, score, span_langs, span_starts) for a text column.

    ``lang`` is ``und`` for null texts and texts without letters.
    """
    kind = "lang string, score double, span_langs array<string>, span_starts array<int>"
    if model is None:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
            F.array().cast("array<string>").alias("span_langs"), F.array().cast("array<int>").alias("span_starts"),
        )

    @F.pandas_udf(kind)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield model.predict(texts.tolist())

    return identify(text)
