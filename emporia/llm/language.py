"""Language identification by a linear-chain conditional random field over words.

Every word gets a language, given its own features and its neighbours, so texts that switch between languages
are labelled word by word.  Features are the word's affixes and letter n-grams, the word itself, and the language whose
lexicon holds it.  The model learns a weight for each feature and language, and one for each pair of languages of
neighbouring words.

Labels are known for whole documents only.  To learn how languages follow each other, training text is made of short
pieces of documents in random order, which switches between languages as mixed texts do.

The model is fitted on a bounded sample (``SAMPLE_DOCUMENTS`` per language, ``SAMPLE_WORDS`` from a random
place of each); every word of every text is labelled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.tables import payloads, read_table

SAMPLE_DOCUMENTS = 600
SAMPLE_WORDS = 80
PIECE_WORDS = (3, 30)
FEATURES = 1 << 16
STEPS = 40
#: Words labelled at once, and distinct words whose scores a task keeps.
BLOCK_WORDS = 200_000
KNOWN_WORDS = 300_000
UNKNOWN = "und"
#: One in four documents is held out of training.
FOLDS, HELD_OUT_FOLD = 4, 2

#: A run of letters; runs beyond 32 letters, as in scripts without spaces, count as several words.
_WORD = re.compile(r"[^\W\d_]{1,32}")


def split_words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def features(word: str) -> list[int]:
    """Numbers of the word's features: itself, its letter trigrams, and first and last two, three and four letters."""
    data = f"<{word}>".encode()
    n = len(data)
    parts = [data, data[:3], data[:4], data[:5], data[-3:], data[-4:], data[-5:], *[data[i:i + 3] for i in range(1, n - 3)]]
    return [(crc32(part) ^ (i if i < 7 else 7) * 0x9E3779B1) % FEATURES for i, part in enumerate(parts)]


def _normalized(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=-1, keepdims=True)


def _local(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def forward_backward(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words up to each word, itself included, and those after it say about its language.

    ``scores`` has a row per word; texts follow each other, and ``starts`` marks their first words.  The words are cut
    into about as many segments as a segment has words.  All segments are worked through side by side: first for what each
    one makes of any state it may begin in, then, from the states that follow, word by word.
    """
    n, k = scores.shape
    steps = max(1, int(np.sqrt(n)))
    segments = -(-n // steps)
    padding = segments * steps - n
    local = np.concatenate([_local(scores), np.ones((padding, k))]).reshape(segments, steps, k)
    first = np.concatenate([starts, np.ones(padding, bool)]).reshape(segments, steps)
    follow = np.exp(transitions - transitions.max())

    passed = np.tile(np.eye(k), (segments, 1, 1))
    for t in range(steps):
        fresh = first[:, t, None, None]
        passed = np.where(fresh, passed.sum(axis=2, keepdims=True), passed @ follow) * local[:, t, None, :]
        passed /= passed.sum(axis=(1, 2), keepdims=True)

    forward, backward = np.empty((segments, k)), np.empty((segments, k))
    state = np.full(k, 1 / k)
    for s in range(segments):
        forward[s] = state
        state = _normalized(state @ passed[s])
    state = np.full(k, 1 / k)
    for s in reversed(range(segments)):
        backward[s] = state
        state = _normalized(passed[s] @ state)

    earlier, later = np.empty_like(local), np.empty_like(local)
    for t in range(steps):
        earlier[:, t] = forward = _normalized(np.where(first[:, t, None], 1.0, forward @ follow) * local[:, t])
    for t in reversed(range(steps)):
        later[:, t] = backward
        ahead = local[:, t] * backward
        backward = _normalized(np.where(first[:, t, None], ahead.sum(axis=1, keepdims=True), ahead @ follow.T))
    return earlier.reshape(-1, k)[:n], later.reshape(-1, k)[:n]


def marginals(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Chance of each language for each word."""
    earlier, later = forward_backward(scores, transitions, starts)
    return _normalized(earlier * later)


def expected_pairs(earlier: np.ndarray, later: np.ndarray, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """How often each language is expected to follow each other one, within one text."""
    both = earlier[:-1, :, None] * np.exp(transitions) * (_local(scores) * later)[1:, None, :]
    return (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int]

    def word_features(self, word: str) -> list[int]:
        found = features(word)
        language = self.lexicon.get(word)
        return found if language is None else [*found, FEATURES + language]

    def score(self, words: list[str]) -> np.ndarray:
        """A row of scores per word."""
        found = [self.word_features(word) for word in words]
        if not found:
            return np.empty((0, len(self.languages)))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        rows = self.weights[np.fromiter((f for fs in found for f in fs), np.int64, sizes.sum())]
        return np.add.reduceat(rows, np.cumsum(sizes) - sizes, axis=0)

    def label(self, text: str) -> list[tuple[str, str]]:
        """The words of a text, each with its likeliest language."""
        words = split_words(text)
        if not words:
            return []
        chances = marginals(self.score(words), self.transitions, np.arange(len(words)) == 0)
        return [(word, self.languages[i]) for word, i in zip(words, chances.argmax(axis=1))]


def fit(samples: list[tuple[str, str]], steps: int = STEPS, seed: int = 5) -> Model:
    """Fit a model to texts with their languages."""
    rng = np.random.default_rng(seed)
    languages = sorted({language for language, _ in samples})
    k = len(languages)
    pieces = []
    for language, text in sorted(samples):
        words, at = split_words(text), 0
        while at < len(words):
            size = int(rng.integers(*PIECE_WORDS))
            pieces.append((languages.index(language), words[at:at + size]))
            at += size
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    words = [word for _, piece in pieces for word in piece]
    labels = np.repeat([language for language, _ in pieces], [len(piece) for _, piece in pieces]).astype(np.int64)
    if not words:
        return Model(languages, np.zeros((FEATURES + k, k)), np.zeros((k, k)), {})

    # The lexicon of a language has the words that it holds more than half of all occurrences of.
    uses = Counter(zip(words, labels.tolist()))
    total = Counter(words)
    lexicon = {word: language for (word, language), n in uses.items() if n > 2 and 2 * n > total[word]}
    model = Model(languages, np.zeros((FEATURES + k, k)), np.zeros((k, k)), lexicon)

    distinct = {word: i for i, word in enumerate(total)}
    places = np.array([distinct[word] for word in words])
    lists = [model.word_features(word) for word in distinct]
    sizes = np.array([len(fs) for fs in lists])
    flat, owner = np.concatenate([np.array(fs) for fs in lists]), np.repeat(np.arange(len(lists)), sizes)
    starts = np.arange(len(words)) == 0
    truth = np.eye(k)[labels]
    pairs = np.zeros((k, k))
    np.add.at(pairs, (labels[:-1], labels[1:]), 1)
    sums = np.full(model.weights.shape, 1e-8), np.full((k, k), 1e-8)
    for _ in range(steps):
        scores = np.add.reduceat(model.weights[flat], np.cumsum(sizes) - sizes, axis=0)[places]
        earlier, later = forward_backward(scores, model.transitions, starts)
        wrong = truth - _normalized(earlier * later)
        by_word = np.stack([np.bincount(places, wrong[:, j], len(lists)) for j in range(k)], axis=1)
        slope = np.stack([np.bincount(flat, by_word[owner, j], FEATURES + k) for j in range(k)], axis=1) - 0.1 * model.weights
        turn = pairs - expected_pairs(earlier, later, scores, model.transitions)
        for values, change, seen in ((model.weights, slope, sums[0]), (model.transitions, turn, sums[1])):
            seen += change ** 2
            values += 0.3 * change / np.sqrt(seen)
    return model


def train(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, words: int = SAMPLE_WORDS) -> Model:
    """Fit a model to ``text`` and ``lang``: about ``documents`` texts of each language, ``words`` words of each text.

    Which texts are taken, and from which place, depends on the texts alone.  Rows without text or language are left out.
    """
    labelled = docs.select(F.col("lang").cast("string").alias("lang"), "text").filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return fit([])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, documents / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)

    def excerpt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data in payloads(batch.column(1)):
                parts = split_words(data.decode())
                start = crc32(data) % max(1, len(parts) - words + 1)
                found.append(" ".join(parts[start:start + words]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["lang", "text"])

    sample = labelled.filter(draw < share[F.col("lang")]).mapInArrow(excerpt, "lang string, text string")
    return fit([(row.lang, row.text) for row in sample.collect()])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Replace ``text`` by ``lang_pred``, the language of most of its words, and ``score``, its share of the text.

    Every word counts for each language by its chance.  A text without letters, NULL included, has language
    ``und`` and score 0, and so has every text if the model knows no language.
    """
    kept = [f for f in docs.schema if f.name not in ("text", "lang_pred", "score")]
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        table = np.empty((0, len(model.languages)))

        def judge(texts: list[list[str]]) -> list[tuple[str, float]]:
            nonlocal table
            if len(known) > KNOWN_WORDS:
                known.clear()
                table = table[:0]
            new = list({word for words in texts for word in words if word not in known})
            known.update(zip(new, range(len(known), len(known) + len(new))))
            table = np.concatenate([table, model.score(new)])
            sizes = np.array([len(words) for words in texts], np.int64)
            places = np.fromiter((known[word] for words in texts for word in words), np.int64, sizes.sum())
            if not len(places) or not model.languages:
                return [(UNKNOWN, 0.0)] * len(texts)
            firsts = (np.cumsum(sizes) - sizes)[sizes > 0]
            starts = np.zeros(len(places), bool)
            starts[firsts] = True
            shares = np.zeros((len(texts), len(model.languages)))
            shares[sizes > 0] = np.add.reduceat(marginals(table[places], model.transitions, starts), firsts, axis=0)
            return [(model.languages[row.argmax()], float(min(1.0, row.max() / n))) if n else (UNKNOWN, 0.0) for row, n in zip(shares, sizes)]

        for batch in batches:
            found, texts, size = [], [], 0
            for data in payloads(batch.column(place)):
                texts.append(split_words(data.decode()))
                size += len(texts[-1])
                if size > BLOCK_WORDS:
                    found += judge(texts)
                    texts, size = [], 0
            found += judge(texts)
            languages, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.names.index(f.name)) for f in kept), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=[*(f.name for f in kept), "lang_pred", "score"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return docs.mapInArrow(run, ", ".join([*schema, "lang_pred string", "score double"]))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen the documents held out."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    model = train(docs.filter(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
