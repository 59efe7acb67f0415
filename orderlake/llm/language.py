"""Language identification by known words, then by character n-grams.

Every word that training saw votes with its log frequency in each language. A
word that training did not see is backed off to its longest known character
n-grams, shorter ones only where no longer one is known.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from string import digits, punctuation

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.staging import stage

UNKNOWN = "und"
_EDGES = punctuation + digits
_REMEMBERED = 50_000  # tokens whose votes a worker keeps before it starts afresh


def as_word(token: str) -> str | None:
    """A lower-case token without the punctuation and digits around it; None if it has no letter."""
    word = token.strip(_EDGES)
    return word if word.isalpha() or any(map(str.isalpha, word)) else None


@dataclass(frozen=True)
class Frequencies:
    """Log frequencies by the hash of a word or n-gram; one column per language."""

    keys: np.ndarray
    logs: np.ndarray

    def find(self, texts: list[str]) -> np.ndarray:
        """The row of each text, -1 where it is unknown."""
        hashes = np.array([xxhash.xxh64_intdigest(t, 42) for t in texts], dtype=np.uint64).view(np.int64)
        at = np.searchsorted(self.keys, hashes)
        at[at == len(self.keys)] = -1
        return np.where(self.keys[at] == hashes, at, -1) if len(self.keys) else at


@dataclass(frozen=True)
class LanguageModel:
    """What is known of the words and n-grams of each language."""

    languages: list[str]
    words: Frequencies
    grams: Frequencies
    longest: int

    def votes(self, words: list[str]) -> np.ndarray:
        """Each word's log frequency in every language; zeros if not even its characters are known.

        An unseen word takes the mean of its longest known n-grams, with its ends marked.
        """
        found = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        at = self.words.find(words)
        found[at >= 0] = self.words.logs[at[at >= 0]]
        left = np.flatnonzero(at < 0)
        for n in range(self.longest, 0, -1):
            marked = [f"<{words[i]}>" for i in left]
            owners = np.repeat(np.arange(len(left)), [max(0, len(m) - n + 1) for m in marked])
            if not len(owners):
                continue
            at = self.grams.find([m[i : i + n] for m in marked for i in range(len(m) - n + 1)])
            owners, at = owners[at >= 0], at[at >= 0]
            times = np.bincount(owners, minlength=len(left))
            sums = np.zeros((len(left), len(self.languages)))
            np.add.at(sums, owners, self.grams.logs[at])
            known = times > 0
            found[left[known]] = sums[known] / times[known, None]
            left = left[~known]
        return found


class Judge:
    """Predicts languages; remembers by token the row of its votes in a table.

    Row 0 belongs to all tokens without a letter, which have no vote.
    """

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1, len(model.languages)), dtype=np.float32)
        self.used = 1

    def learn(self, tokens: list[str]) -> None:
        """Remember the votes of new tokens."""
        words = [as_word(token) for token in tokens]
        known = [(token, word) for token, word in zip(tokens, words) if word is not None]
        self.rows.update(dict.fromkeys(tokens, 0))
        self.rows.update((token, self.used + i) for i, (token, _) in enumerate(known))
        end = self.used + len(known)
        if end > len(self.table):
            self.table = np.concatenate([self.table, np.zeros((end, self.table.shape[1]), dtype=np.float32)])
        self.table[self.used : end] = self.model.votes([word for _, word in known])
        self.used = end

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text, and how surely it is that one (0 to 1)."""
        if len(self.rows) > _REMEMBERED:
            self.__init__(self.model)
        tokens = text.lower().split() if text else []
        if new := list(dict.fromkeys(t for t in tokens if t not in self.rows)):
            self.learn(new)
        at = np.fromiter(map(self.rows.__getitem__, tokens), dtype=np.int64, count=len(tokens))
        at = at[at > 0]
        if not len(at) or not self.model.languages:
            return UNKNOWN, 0.0
        mean = self.table[at].mean(axis=0, dtype=np.float64)
        return self.model.languages[int(mean.argmax())], float(1.0 / np.exp(mean - mean.max()).sum())


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for text, lang in zip(batch["text"], batch["lang"]):
            counts[lang].update(text.lower().split())
        rows = [(lang, word, n) for lang, tokens in counts.items() for token, n in tokens.items() if (word := as_word(token))]
        yield pd.DataFrame(rows, columns=["lang", "word", "n"])


def _frequencies(counts: DataFrame, key: str, n: str, totals: dict[str, float]) -> Frequencies:
    """Smoothed log frequencies from counts by ``key`` and ``lang``."""
    rows = counts.select(F.xxhash64(key).alias("key"), "lang", F.col(n).cast("double").alias("n")).toArrow()
    keys, at = np.unique(rows["key"].to_numpy(), return_inverse=True)
    column = {lang: i for i, lang in enumerate(totals)}
    table = np.zeros((len(keys), len(column)), dtype=np.float32)
    np.add.at(table, (at, np.array([column[x] for x in rows["lang"].to_pylist()], dtype=np.int64)), rows["n"].to_numpy())
    return Frequencies(keys, np.log((table + 0.5) / (np.array(list(totals.values())) + 1.0)).astype(np.float32))


def train_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, rows: int = 20_000, seed: int = 7
) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled rows.

    If there are more than ``rows`` of them, about so many are drawn by ``seed``;
    that bounds the model. Spark counts their words and n-grams (up to ``longest``
    characters, word ends marked), and the model keeps all of them, as hashes.
    Rows whose text or language is null teach nothing; with no rows left the
    model knows no language.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    share = min(1.0, rows / max(1, usable.count()))
    words = stage(
        (usable if share == 1 else usable.sample(share, seed))
        .mapInPandas(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n")),
        "words",
    )
    marked = F.concat(F.lit("<"), F.col("word"), F.lit(">"))
    # a few very common words must not drown the rest
    weighed = words.select("lang", "n", marked.alias("marked"), F.log1p("n").alias("weight"))
    size = F.length("marked")
    cuts = F.transform(
        F.sequence(F.lit(1), F.least(F.lit(longest), size)),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.substring("marked", i, n)),
    )
    grams = weighed.select("lang", "weight", F.explode(F.flatten(cuts)).alias("gram")).groupBy("lang", "gram").agg(F.sum("weight").alias("n"))
    totals = weighed.groupBy("lang").agg(F.sum("n").alias("words"), F.sum(F.col("weight") * size).alias("grams")).orderBy("lang").collect()
    return LanguageModel(
        [r["lang"] for r in totals],
        _frequencies(words, "word", "n", {r["lang"]: r["words"] for r in totals}),
        _frequencies(grams, "gram", "n", {r["lang"]: r["grams"] for r in totals}),
        longest,
    )


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, by its whole text.

    A null text, or one without a letter, gets ``und`` and 0. So does every
    text if the model knows no language. Ties go to the language that sorts
    first. Columns of these two names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang string, score double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = Judge(shared.value)
        for batch in batches:
            yield pd.DataFrame(map(judge.predict, batch), columns=["lang", "score"])

    # taken for nondeterministic, a text is judged once even where a filter and later columns both use the result
    found = docs.withColumn("lang_pred", predict.asNondeterministic()(F.col(text)))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))
