"""License scans by digest: whole texts are normalized, hashed and looked up.

Two copies of a license differ in case, punctuation, line breaks, the title, the copyright line and
some spellings.  All of these are removed first, so that equal licenses have equal digests.  What is
looked up is every document as a whole, and each of its lines, since a license is often named
in one line ("Released under the MIT License.").  Known texts are files in ``licenses/``, named by
SPDX identifier, with ``----`` between several texts for one license; callers may pass their own.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.tables import read_table, row_key
from emporia.operators.joins import join_lookup

#: Spellings that mean the same in a license, after punctuation has become spaces.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense", "sublicence": "sublicense",
    "non commercial": "noncommercial", "non infringement": "noninfringement", "copyright owner": "copyright holder",
    "copyright owners": "copyright holders", "acknowledgement": "acknowledgment", "favour": "favor",
    "organisation": "organization", "merchantibility": "merchantability", "https": "http",
    # Former addresses of the Free Software Foundation, which its licenses quote.
    "59 temple place suite 330 boston ma 02111 1307": "51 franklin street fifth floor boston ma 02110 1301",
    "675 mass ave cambridge ma 02139": "51 franklin street fifth floor boston ma 02110 1301 usa",
}
#: Words that follow "copyright" inside the sentences of licenses, where a line may break before it.
_NO_HOLDER = ("holders?|owners?|ownership|notices?|and|or|of|on|if|is|are|also|in|to|the|that|this|those|law|laws|line|license|licence|licenses"
              "|disclaimer|permission|interest|resulting|treaty|statement|patent|doctrines|like|protection|rights?|status|act")
#: A line that only says who holds the copyright, or that rights are reserved.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n©]*(?:(?:copyright|\(c\)|©)[ \t]*(?:\(c\)|©|<|\[|\d)|copyright:?[ \t]+(?!(?:" + _NO_HOLDER + r")\b)\p{L}).*$"
                  r"|^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$")
#: The title at the start of a text, such as "The MIT License (MIT)", if a whole license follows and not just a notice.
TITLE = (r"\A +(?:(?:the|a|mit|expat|x11|isc|zlib|bsd|apache|mozilla|boost|gnu|lesser|library|general|public|free|documentation|artistic"
         r"|creative|commons|legal|code|cc0|universal|unlicense|new|modified|revised|simplified|clause|open|source|software|license|version|v?\d+"
         r"|january|february|march|june|august|november|http|www|org|opensource|licenses) )++(?=.{300})")


def canonical(text: str | Column) -> Column:
    """The words of a text in lower case, one space around each, without title and copyright lines."""
    words = F.lower(text)
    marked = F.contains(words, F.lit("(c)")) | F.contains(words, F.lit("©")) | F.contains(words, F.lit("copyright")) \
        | F.contains(words, F.lit("all rights reserved"))
    # Few texts hold such a line, and looking for its marks is much cheaper than matching it.
    words = F.when(marked, F.regexp_replace(words, COPYRIGHT_LINE, " ")).otherwise(words)
    words = F.concat(F.lit(" "), F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(F.regexp_replace(words, TITLE, " "))


def digest(text: str | Column) -> Column:
    """SHA-256 of the canonical text, empty for NULL.

    A value that is never NULL spares joins a filter that would compute it once more.
    """
    return F.coalesce(F.sha2(canonical(text), 256), F.lit(""))


def _with_terms_alone(text: str) -> list[str]:
    terms, end, advice = text.partition("END OF TERMS AND CONDITIONS")
    return [text, terms, terms + end] if advice.strip() else [text]


def known_licenses(spark: SparkSession) -> DataFrame:
    """The license texts that come with the library: ``license_id``, ``text``.

    Advice on how to apply a license may follow its terms; the terms alone are a text of their own.
    """
    rows = [(file.name.removesuffix(".txt"), part.strip())
            for file in sorted(files("emporia.llm").joinpath("licenses").iterdir(), key=lambda f: f.name)
            for text in file.read_text(encoding="utf-8").split("\n----\n")
            for part in _with_terms_alone(text)]
    return spark.createDataFrame(rows, "license_id string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``license_id``, the license that a document's whole text is, and ``notices``, those that its lines name.

    ``license_id`` is NULL for other texts, ``notices`` is sorted and may be empty.  Columns of these
    names are replaced.  If several known texts have one digest, the first license_id counts.
    NULL and empty texts have no license.  The text column is left out of the result.
    """
    digests = (known.filter(canonical("text") != "").groupBy(digest("text").alias("digest"))
               .agg(F.min("license_id").alias("known_id")))
    docs = docs.drop("license_id", "notices")
    keyed = docs.select(row_key().alias("row"), "text")
    whole = keyed.select("row", digest("text").alias("digest"), F.lit(True).alias("whole"))
    lines = keyed.select("row", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("row", digest("line").alias("digest"), F.lit(False).alias("whole"))
    found = (join_lookup(whole.union(lines), digests, "digest").groupBy("row")
             .agg(F.min(F.when(F.col("whole"), F.col("known_id"))).alias("license_id"),
                  F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("known_id")))).alias("notices")))
    others = [c for c in docs.columns if c != "text"]
    return (docs.select(F.struct(*others).alias("document"), row_key().alias("row")).join(found, "row", "left")
            .select("document.*", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The license of every document, and the licenses that its lines name."""
    return find_licenses(read_table(spark, source_dir, "documents").select("doc_id", "text"), known_licenses(spark))
