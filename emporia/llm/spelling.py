"""Group spelling variants: frequent words and the rare words that differ from them by one letter.

Words that differ by one inserted, deleted or replaced letter agree in their first or in their second half.
Two search schemes find them: match one half exactly, then extend across the other half allowing one error.

* *Shards.*  Words that agree in a half also agree in its outermost letters, so each word goes into one shard by its
  first letters and one by its last.  Letters that too many words share are dealt out over a grid of shards.
* *Index.*  A shard joins its words with delimiters and sorts the suffixes.  Counting the letters before the
  sorted suffixes turns the range of suffixes that begin with some string into the range for one more letter in front.
  A second index, over the reversed words, extends the other way.
* *Search.*  All words of a shard are looked up at once, one letter at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.suffixes import suffix_array
from emporia.llm.tables import payloads, read_table
from emporia.operators.joins import join_lookup
from emporia.session import cut_lineage

MIN_LETTERS = 7
MIN_COUNT = 2
#: A word's form occurs at least so many times as often as the word.
FORM_RATIO = 10
#: One in so many runs of letters of a document loses a letter before words are counted.
TYPO_RATE = 31
#: Words in a shard, words looked up at once, and distinct words that are counted before they are handed on.
SHARD_WORDS = 50_000
BLOCK_WORDS = 20_000
COUNTED_WORDS = 500_000

_DELIMITER = 10


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, typo_rate: int = TYPO_RATE) -> DataFrame:
    """How often each word (``word``, ``n``) of at least ``min_letters`` letters occurs in ``doc_id``, ``text``.

    A word is a run of Latin letters, A-Z lower-cased.  Where ``typo_rate`` divides the checksum of
    ``<doc_id>:<word>``, the word loses a letter chosen by the checksum.  NULL texts have no words; a NULL id counts
    as empty.
    """
    letters = re.compile("[a-zÀ-ÿ]{%d,}" % min_letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, data in zip(batch.column(0), payloads(batch.column(1))):
                start = crc32(f"{'' if doc_id.as_py() is None else doc_id}:".encode())
                for word, n in Counter(letters.findall(data.lower().decode())).items():
                    checksum = crc32(word.encode(), start)
                    if checksum % typo_rate == 0:
                        at = checksum % len(word)
                        word = word[:at] + word[at + 1:]
                        if len(word) < min_letters:
                            continue
                    counts[word] += n
                if len(counts) > COUNTED_WORDS:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    return (docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


class Index:
    """The sorted suffixes of delimited words, searched from the end of a word to its start."""

    def __init__(self, words: list[bytes]):
        """``words`` are sorted and distinct."""
        text = np.frombuffer(b"\n" + b"".join([w + b"\n" for w in words]), np.uint8)
        order = suffix_array(text - np.uint8(1))  # letters go up to 255, sorting to 254
        self.before = np.where(order > 0, text[order - 1], 0)  # the letter before each suffix
        self.letters = np.unique(text)[1:]
        self.n_words = len(words)
        # Counting letters: how often each one occurs before every eighth suffix, and the eight letters from there on.
        symbols, number = np.unique(self.before, return_inverse=True)
        self.columns, blocks = len(symbols) + 1, len(text) // 8 + 1  # one column for letters that do not occur
        self.number = np.full(256, len(symbols))
        self.number[symbols] = np.arange(len(symbols))
        self.eights = np.concatenate([self.before, np.zeros(8 * blocks - len(text), np.uint8)]).view("<u8")
        counts = np.bincount(np.arange(len(text)) // 8 * self.columns + number, minlength=blocks * self.columns).reshape(blocks, -1)
        totals = counts.sum(axis=0)
        self.counts = (np.cumsum(counts, axis=0) - counts + np.cumsum(totals) - totals).astype(np.int32).ravel()

    def _put_in_front(self, letters: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The rank of a suffix with a letter in front: smaller letters come first, then the same letter before earlier suffixes."""
        block = ranks >> 3
        low_bits, ones = np.uint64(0x7F7F7F7F7F7F7F7F), np.uint64(0x0101010101010101)
        differing = self.eights[block] ^ (letters.astype(np.uint64) * ones)
        equal = ~(((differing & low_bits) + low_bits) | differing | low_bits)  # the top bit of each byte that agrees
        earlier = (np.uint64(1) << ((ranks & 7) << 3).astype(np.uint64)) - np.uint64(1)
        return self.counts[block * self.columns + self.number[letters]] + np.bitwise_count(equal & earlier)

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes with one more letter in front; the start is the end if there are none."""
        return self._put_in_front(letters, low), self._put_in_front(letters, high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The letters that can be put in front of each range: numbers of ranges, and letters."""
        size = high - low
        few = np.flatnonzero(size <= len(self.letters))
        many = np.flatnonzero(size > len(self.letters))
        owner = np.repeat(few, size[few])
        at = np.arange(len(owner)) - np.repeat(np.cumsum(size[few]) - size[few], size[few]) + low[owner]
        seen = np.unique(owner * 256 + self.before[at])
        seen = seen[seen % 256 > _DELIMITER]
        return (np.concatenate([seen // 256, np.repeat(many, len(self.letters))]),
                np.concatenate([seen % 256, np.tile(self.letters, len(many))]))


def search(index: Index, text: np.ndarray, ends: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the words of the index that differ by one letter from those that end at ``ends`` in ``text``.

    The last ``exact`` letters must agree; the error is in front of them.  Returns numbers of words
    looked up and of words found.
    """
    asked, low = np.arange(len(ends)), np.zeros(len(ends), np.int64)
    high = low + index.n_words + 1  # all suffixes that begin with a delimiter
    for step in range(int(exact.max(initial=0))):
        going = exact[asked] > step
        low[going], high[going] = index.extend(text[ends[asked[going]] - 1 - step], low[going], high[going])
        kept = low < high
        asked, low, high = asked[kept], low[kept], high[kept]
    left = (lengths - exact)[asked]  # letters that are still to be matched
    starts = ends - lengths

    def following(asked: np.ndarray, left: np.ndarray) -> np.ndarray:
        return np.where(left > 0, text[starts[asked] + np.maximum(left, 1) - 1], _DELIMITER)

    # Searches that have used up their error: word looked up, range, and letters left.
    erred = [np.empty(0, np.int64)] * 4
    found, step = [], 0
    while len(asked) or len(erred[0]):
        letter = following(erred[0], erred[3])
        erred[1:3] = index.extend(letter, *erred[1:3])
        alive = erred[1] < erred[2]
        done = alive & (letter == _DELIMITER)
        found.append((erred[0][done], erred[1][done] - 1))  # suffixes with a delimiter in front are in the order of the words
        erred = [column[alive & ~done] for column in erred]
        erred[3] -= 1
        if not len(asked):
            continue
        owner, letter = index.letters_before(low, high)
        below, above = index.extend(letter, low[owner], high[owner])
        some = below < above
        owner, letter, below, above = owner[some], letter[some], below[some], above[some]
        more = left > 0
        same = letter == following(asked, left)[owner]
        other = more[owner] & ~same
        new = [(asked[owner], below, above, left[owner]),  # one letter too many
               (asked[owner[other]], below[other], above[other], left[owner[other]] - 1),  # another letter
               (asked[more], low[more], high[more], left[more] - 1)]  # one too few
        erred = [np.concatenate(parts) for parts in zip(erred, *new)]
        asked, low, high, left = asked[owner[same]], below[same], above[same], left[owner[same]] - 1
        step += 1
        if step % 16 == 0:  # in long words, errors at different places may lead to one search
            erred = list(np.unique(np.stack(erred), axis=1))
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (asked, asked)


def near_words(words: list[bytes], wanted: np.ndarray, candidates: np.ndarray, from_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a wanted word and a candidate, as numbers of ``words``, that differ by one letter.

    Only pairs that agree in the wanted word's second half are found if ``from_end``, else those that agree in its first
    half; a pair that agrees in both is left to the first half.
    """
    ordered = sorted((words[i] if from_end else words[i][::-1], i) for i in candidates.tolist())
    index = Index([word for word, _ in ordered])
    numbers = np.array([i for _, i in ordered], np.int64)
    pairs = []
    for at in range(0, len(wanted), BLOCK_WORDS):
        block = wanted[at:at + BLOCK_WORDS]
        asked = [words[i] if from_end else words[i][::-1] for i in block.tolist()]
        lengths = np.array([len(w) for w in asked])
        first_half = lengths // 2
        one, other = search(index, np.frombuffer(b"".join(asked), np.uint8), np.cumsum(lengths), lengths,
                            lengths - first_half if from_end else first_half)
        found = np.unique(one * len(words) + numbers[other]) if len(one) else one
        one, other = np.divmod(found, len(words))
        if from_end:
            new = np.array([not words[j].startswith(words[block[i]][:first_half[i]]) for i, j in zip(one.tolist(), other.tolist())], bool)
            one, other = one[new], other[new]
        pairs.append((block[one], other))
    return tuple(np.concatenate(side) for side in zip(*pairs)) if pairs else (wanted, wanted)


def _shard_letters(length: Column) -> Column:
    """Outermost letters by which words of a length are looked up; never more than half of the word."""
    return F.when(length < 10, 3).when(length < 16, 5).otherwise(8)


def _shards(words: DataFrame, shard_words: int) -> DataFrame:
    """Deal out ``word``, ``n`` so that words which agree in a half share a shard of bounded size.

    A row is ``wanted``, or ``offered`` as an answer, or both.  It is offered to words one letter longer or shorter, too.
    """
    length = F.length("word")
    sizes = F.array_distinct(F.array(*[_shard_letters(length + i) for i in (-1, 0, 1)]))
    dealt = (words.select("word", "n", F.explode(sizes).alias("size"), F.explode(F.array(F.lit(False), F.lit(True))).alias("from_end"))
             .withColumn("wanted", F.col("size") == _shard_letters(length))
             .withColumn("key", F.when(F.col("from_end"), F.right("word", "size")).otherwise(F.left("word", "size"))))
    total = words.count()
    crowded = (dealt.groupBy("from_end", "key").agg(F.ceil(F.count(F.lit(1)) / shard_words).cast("int").alias("parts"))
               .filter("parts > 1"))
    dealt = join_lookup(dealt, crowded, ["from_end", "key"], "left")
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)

    def cell(row: Column, column: Column, wanted: Column, offered: Column) -> Column:
        return F.struct(F.concat_ws("/", "key", row, column).alias("cell"), wanted.alias("wanted"), offered.alias("offered"))

    grid = F.concat(F.transform(others, lambda i: cell(part, i, (i == part) & F.col("wanted"), F.lit(True))),
                    F.transform(F.filter(others, lambda i: (i != part) & F.col("wanted")), lambda i: cell(i, part, F.lit(True), F.lit(False))))
    shard = F.pmod(F.xxhash64("key"), F.lit(max(1, total // shard_words))).cast("string")
    alone = F.array(F.struct(shard.alias("cell"), F.col("wanted"), F.lit(True).alias("offered")))
    return (dealt.withColumn("cell", F.explode(F.when(F.col("parts").isNull(), alone).otherwise(grid)))
            .select("from_end", F.col("cell.cell").alias("shard"), "word", "n", F.col("cell.wanted").alias("wanted"),
                    F.col("cell.offered").alias("offered")))


def near_counts(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """For each word with any, how many words are near it (``n_near``), and the most frequent of them (``best``: n, word)."""

    def look_up(table: pa.Table) -> pa.Table:
        words = [w.encode("latin-1") for w in table.column("word").to_pylist()]
        counts = table.column("n").to_numpy()
        wanted, offered = (np.flatnonzero(table.column(c).to_numpy()) for c in ("wanted", "offered"))
        one, other = near_words(words, wanted, offered, table.column("from_end")[0].as_py())
        alphabetical = np.empty(len(words), np.int64)
        alphabetical[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        order = np.lexsort([alphabetical[other], -counts[other], one])
        one, other = one[order], other[order]
        first = np.flatnonzero(np.r_[True, one[1:] != one[:-1]]) if len(one) else one
        return pa.table({"word": table.column("word").take(pa.array(one[first])),
                         "n_near": pa.array(np.diff(np.append(first, len(one)))),
                         "near_n": pa.array(counts[other[first]]),
                         "near": table.column("word").take(pa.array(other[first]))})

    # Shards are small but take long, so they are not to be put together into few tasks.
    tasks = 2 * words.count() // shard_words + 1
    found = (_shards(words, shard_words).repartition(tasks, "from_end", "shard").groupBy("from_end", "shard")
             .applyInArrow(look_up, "word string, n_near long, near_n long, near string"))
    # Of equally frequent words the smallest comes first.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.near").alias("word")).alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word (``root``) that each word reaches over its form.

    Forms are ever more frequent, so chains are short; each round doubles the steps taken.
    """
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = cut_lineage(join_lookup(forms, further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Find the usual form of rare words.

    ``words`` has distinct Latin words of six letters or more (``word``) and their counts (``n``).  Words that occur at least
    ``min_count`` times are compared; two are near if they differ by one inserted, deleted or replaced letter.
    A word's ``form`` is its most frequent near word (of equals the first in code-point order) if that is at least
    ``ratio`` times as frequent, else NULL.  ``root`` is the last word that forms lead to, the word itself without one.
    Returns word, form, root, n, n_near (number of near words) and form_n.  An empty table gives an empty result.
    """
    known = cut_lineage(words.select("word", "n").filter(F.col("n") >= min_count))
    near = near_counts(known, shard_words)
    is_form = F.col("best.n") >= ratio * F.col("n")
    judged = cut_lineage(known.join(near, "word", "left")
                         .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n")))
    roots = _roots(judged.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(count_words(read_table(spark, source_dir, "documents")))
