"""Language identification in two steps: a linear support vector machine for each pair
of language families, then one for each pair of languages within the chosen family."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.features import Model, char_ngrams, dense, fit_linear, hinge_slope, labelled_sample, sigmoid
from tessellate.llm.text import Texts, text_blocks

UNKNOWN = "und"
#: Language families by language code; a code that is not here is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True


def language_features(texts: Texts):
    return [char_ngrams(texts, 1), char_ngrams(texts, 3)]


@dataclass
class PairMachines:
    """One machine for each pair of names; a text gets the name with the most wins, and
    of names with equal wins the one with the larger summed margin."""

    names: list[str]
    machines: dict[tuple[int, int], Model]

    def predict(self, channels) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best name, and a confidence from 0 to 1 (1 if there is one name)."""
        n = len(channels[0][1]) - 1
        votes, lowest = np.zeros((n, len(self.names))), np.full((n, len(self.names)), np.inf)
        for (a, b), machine in self.machines.items():
            z = machine.margin(channels)
            for name, own in ((a, z), (b, -z)):
                votes[:, name] += (own > 0) + 1e-3 * np.tanh(own)
                lowest[:, name] = np.minimum(lowest[:, name], own)
        best = votes.argmax(1)
        return best, sigmoid(2 * lowest[np.arange(n), best].clip(-20, 20))


def train_pairs(x: np.ndarray, y: np.ndarray) -> PairMachines:
    names = sorted(set(y))
    machines = {}
    for a, b in combinations(range(len(names)), 2):
        rows = (y == names[a]) | (y == names[b])
        machines[a, b] = fit_linear(x[rows], np.where(y[rows] == names[a], 1, -1).astype(np.float32), hinge_slope, 2.0)
    return PairMachines(names, machines)


@dataclass
class LanguageModel:
    families: PairMachines
    within: list[PairMachines]

    def predict(self, texts: Texts) -> tuple[list[str], np.ndarray]:
        """Language and confidence; a text without any letter is of unknown language,
        with confidence 0."""
        channels = language_features(texts)
        family, score = self.families.predict(channels)
        lang = np.full(len(texts), UNKNOWN, object)
        for i, machines in enumerate(self.within):
            rows = family == i
            if rows.any():
                best, sure = machines.predict(channels)
                lang[rows] = np.array(machines.names, object)[best[rows]]
                score[rows] *= sure[rows]
        ascii_letters = np.add.reduceat(np.append(_LETTER[texts.data], False), texts.bounds[:-1]) if len(texts) else []
        for i in np.flatnonzero((np.diff(texts.bounds) == 0) | (np.asarray(ascii_letters) == 0)):
            if not any(c.isalpha() for c in texts.bytes_of(i).decode("utf-8", "replace")):
                lang[i], score[i] = UNKNOWN, 0.0
        return list(lang), score


def train_language(docs: DataFrame, label: str = "lang", max_rows: int = 4000) -> LanguageModel:
    """Learns from at most about ``max_rows`` documents (``doc_id, text`` and the label
    column), rows without a label left out. With no labelled row every text is of
    unknown language."""
    x, y = labelled_sample(docs, docs.where(F.col("text").isNotNull()), label, max_rows, lambda t: dense(language_features(t)))
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    family = np.array([family_of.get(code, code) for code in y], object)
    names = sorted(set(family))
    if not names:
        return LanguageModel(PairMachines([UNKNOWN], {}), [PairMachines([UNKNOWN], {})])
    return LanguageModel(train_pairs(x, family), [train_pairs(x[family == name], y[family == name]) for name in names])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its text alone."""
    def run(batches):
        for batch, texts in text_blocks(batches):
            lang, score = model.predict(texts)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(lang, pa.string()), "score": score})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")
