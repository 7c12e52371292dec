"""Document fingerprints by SpotSigs: chains of content words that follow common words.

Common words are spread over running text but rare in menus and lists, so the
words after them mark the prose.  A signature is a common word with the next two
content words; a fingerprint is the set of a text's signatures.  All
steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.llm.saved import saved

#: Frequent function words of English, German, French and Spanish.
ANCHORS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "auf", "das", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "avec", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pour", "que", "qui", "sur", "un", "une",
    "como", "con", "el", "es", "las", "los", "no", "para", "por", "se", "su", "y",
]
#: Ids in a bucket; neighbours are found within buckets.
BUCKET = 1024


def _named(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _pairs(words: Column, of: Callable[[Column, Column], Column]) -> Column:
    """``of`` each word and the next one, without nulls; the last word's next one is null."""
    after = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.filter(F.zip_with(words, after, of), lambda x: x.isNotNull())


def _content(word: Column, after: Column) -> Column:
    """The next word if it is a content word, with the common word before it, if any, and a space between them."""
    return F.when(~after.isin(ANCHORS) & (after != ""), F.when(word.isin(ANCHORS), F.concat(word, F.lit(" "), after)).otherwise(after))


def _chain(word: Column, after: Column) -> Column:
    return F.when(word.contains(" ") & after.isNotNull(), F.hash(word, F.substring_index(after, " ", -1)))


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text as integers.

    A text without any, such as an empty one, has a single signature of the
    whole text, so that equal texts always agree.
    """
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    spots = _named(_named(words, lambda w: _pairs(w, _content)), lambda w: _pairs(w, _chain))
    whole = F.array(F.hash(F.lower(text), F.lit("whole")))
    return _named(F.array_sort(F.array_distinct(spots)), lambda s: F.when(F.size(s) > 0, s).otherwise(whole))


def fingerprint(marks: Column) -> Column:
    """Signatures as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(marks, lambda m: F.lpad(F.lower(F.hex(m.cast("long").bitwiseAND(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 without a comparison if their sizes rule ``least`` out."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = _named(F.size(F.array_intersect(a, b)), lambda n: n / (F.size(a) + F.size(b) - n))
    return F.when(small < large * least, 0.0).otherwise(shared)


def in_ring(rows: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """``rows`` dealt into buckets of ids, and a window in which each row is followed by the next larger ``doc_id``.

    Each bucket also gets a copy of the next bucket's first row, marked
    ``lent``, and the last one that of the first.  A null id comes first; rows
    with one id stand in the order of their text's hash.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = rows.withColumns({"place": place, "lent": F.lit(False)})
    rows = rows.withColumn("bucket", F.shiftright("place", BUCKET.bit_length() - 1))
    ring = Window.orderBy("bucket")  # a row for each bucket
    before = F.coalesce(F.lag("bucket").over(ring), F.first("bucket").over(Window.orderBy(F.desc("bucket"))))
    heads = saved(rows.groupBy("bucket").agg(F.min("place").alias("place")).select("place", before.alias("to")))
    lent = rows.join(heads, "place").withColumns({"bucket": F.col("to"), "lent": F.lit(True)}).drop("to")
    order = Window.partitionBy("bucket").orderBy("lent", "place", F.xxhash64("text"))
    return rows.unionByName(lent), order


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they are.

    The edited text has its last half replaced by the beginning of the next
    document in ``doc_id`` order, as much as there is.  A null text is empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows, order = in_ring(docs.select("doc_id", text.alias("text")))
    rows = rows.withColumn("marks", signatures(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)
    )
    return (
        rows.withColumns({"next_text": F.lead("text").over(order), "next_marks": F.lead("marks").over(order)})
        .where(~F.col("lent"))
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "marks", "next_marks")
        .withColumn("edited_marks", signatures(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            fingerprint(F.col("marks")).alias("fingerprint"),
            fingerprint(F.col("edited_marks")).alias("edited_fingerprint"),
            likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
            likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
        )
    )
