"""Quality rules as a cascade that stops at the first rule a document breaks.

Rules differ in what they cost and in how many documents they reject.  Both are
measured on a bounded sample, and the rules then run in the order of documents
rejected per second, so that cheap and telling rules spare the others most work.
The order only affects the speed and the rule that is named: a document is kept if
it breaks none of the rules, which does not depend on their order.
"""

from __future__ import annotations

import time
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.tables import payloads, read_table

SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 1000
REPEAT_WINDOW = 8


class Text:
    """A text with the measures that rules ask for, each computed when first needed."""

    def __init__(self, data: bytes):
        self.data = data
        self.words = data.split()

    @cached_property
    def chars(self) -> str:
        return self.data.decode("utf-8", "replace")

    @cached_property
    def word_chars(self) -> int:
        return len(self.chars) - sum(map(self.chars.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.chars.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any run of eight words that the text holds at least twice."""
        n = len(self.words) - REPEAT_WINDOW + 1
        if n < 2:
            return 0
        ids = np.fromiter(map(hash, self.words), np.int64, len(self.words)).view(np.uint64)
        runs = np.zeros(n, np.uint64)
        for i in range(REPEAT_WINDOW):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + (ids[i:i + n] ^ (ids[i:i + n] >> np.uint64(29)))
        order = np.argsort(runs)
        same = np.diff(runs[order]) == 0
        if not same.any():
            return 0
        repeated = np.zeros(n, bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        covered = np.zeros(len(self.words), bool)
        for i in range(REPEAT_WINDOW):
            covered[i:i + n] |= repeated
        return int(covered.sum())


@dataclass(frozen=True)
class Rule:
    name: str
    broken_by: Callable[[Text], bool]


def _shouts(text: Text) -> bool:
    """Most letters are capitals, which no language of running prose has."""
    upper = sum(map(str.isupper, text.chars))
    return upper > 20 and 2 * upper > sum(map(str.isalpha, text.chars))


def _few_letters(text: Text) -> bool:
    letters = sum(map(str.isalnum, text.chars))
    if 10 * letters >= 6 * text.word_chars:
        return False
    # Vowel signs of Indic and other scripts are combining marks, and as much a part of words as letters.
    letters += sum(unicodedata.category(c) in ("Mn", "Mc") for c in text.chars)
    return 10 * letters < 6 * text.word_chars


#: Wide margins: each rule names a kind of text that is not prose, and leaves doubtful texts in.
RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > 3 * len(t.words)),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("word_length", lambda t: not 2 * len(t.words) <= t.word_chars <= 25 * len(t.words)),
    Rule("few_letters", _few_letters),
    Rule("capitals", _shouts),
)


def fails_base(text: Text) -> bool:
    """Too short, or mostly repetition."""
    return len(text.words) < 20 or 100 * text.n_repeat_words > 30 * len(text.words)


def rule_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[int]:
    """Places of the rules in ``rules``, most rejections per second first, from at most ``sample_rows`` documents."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for data in payloads(batch.column(0)):
                for i, rule in enumerate(rules):
                    text = Text(data)  # afresh, so that no rule profits from what another has computed
                    began = time.perf_counter()
                    rejected[i] += rule.broken_by(text)
                    seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(seconds),
                                          pa.array(rejected, pa.int64())], names=["rule", "seconds", "rejected"])

    total = docs.count()
    sample = docs.select("text").sample(min(1.0, 3 * sample_rows / max(1, total)), seed=7).limit(sample_rows)
    found = (sample.mapInArrow(measure, "rule int, seconds double, rejected long")
             .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    gain = {row.rule: row.rejected / max(row.seconds, 1e-9) for row in found}
    return sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))


MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
            "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean", "broken_rule": "string"}


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measure every text and say whether it is kept.

    Adds the columns of ``MEASURES`` to ``docs``, replacing columns of the same
    names.  ``broken_rule`` names the rule that rejected a document ("base" for the
    base rule, which comes first), NULL if it is kept.  NULL and empty texts have no
    words, and the base rule rejects them.  An empty table gives an empty result.
    """
    docs = docs.drop(*MEASURES)
    cascade = [rules[i] for i in rule_order(docs, rules, sample_rows)]
    place = docs.columns.index("text")

    def verdict(data: bytes) -> tuple:
        text = Text(data)
        base = fails_base(text)
        broken = "base" if base else next((rule.name for rule in cascade if rule.broken_by(text)), None)
        return (len(text.words), text.word_chars, text.n_symbols, text.n_dup_lines, text.n_repeat_words,
                base, broken is None, broken)

    types = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*map(verdict, payloads(batch.column(place))))) or [()] * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, types[t]) for c, t in zip(found, MEASURES.values()))],
                names=[*batch.schema.names, *MEASURES])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
                       + [f"{name} {kind}" for name, kind in MEASURES.items()])
    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts, repetition and the verdict of the quality rules for every document."""
    return judge(read_table(spark, source_dir, "documents").select("doc_id", "text")).drop("text")
