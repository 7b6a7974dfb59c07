"""Drops lines that follow a template recurring across documents.

Lines go down a tree of fixed depth: by their number of words, then by their
leading words, where a word with a digit counts as a variable field. A leaf
can hold several templates. Each keeps the words that its lines share, at
least ``similarity`` of those after the leading ones, and has variable fields
at the other positions. A line is boilerplate when it, or a template that it
follows, stands in at least ``min_docs`` documents.

Copies of a whole document are not boilerplate. They are told apart by the
other documents that hold a line: where at least ``min_docs`` and half of these
have mainly text of their own, the line is boilerplate and goes everywhere,
also from a short text under a long header. Otherwise it goes only from
documents that have mainly text of their own. Documents with the same recurring
lines and little else count once there. So whole copies keep what they share
only with each other.

Lines with fewer than ``min_words`` words besides fields are never dropped.
Null texts stay null, documents without an id keep all their lines, and no
document is removed. All of it is DataFrame expressions; counts per line and
leaf are summed before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.stored import stored

_FIELD = "<*>"


def _masked_lines(text: Column) -> Column:
    """The lines of ``text`` with one space between words and a placeholder for each word that has a digit."""
    spaced = F.regexp_replace(text, r"[\t\x0B\f\r][ \t\x0B\f\r]*| [ \t\x0B\f\r]+", " ")
    masked = F.regexp_replace(spaced, r"(?<![^ \n])[^ \n0-9]*+[0-9][^ \n]*+", _FIELD)
    return F.transform(F.split(masked, "\n", -1), F.trim)


def _leaf(masked: Column, depth: int) -> Column:
    return F.xxhash64(F.size(F.split(masked, " ")), F.substring_index(masked, " ", depth))


def drop_recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_words: int = 3,
    depth: int = 3, similarity: float = 0.6, most: float = 0.5,
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text, and its other columns as they are."""

    def lines_of(docs: DataFrame) -> DataFrame:
        return (
            docs.select("id", F.explode(F.array_distinct(_masked_lines(F.col("text")))).alias("line"))
            .filter(F.size(F.array_remove(F.split("line", " "), _FIELD)) >= min_words)
            .select("id", "line", F.xxhash64("line").alias("key"), _leaf(F.col("line"), depth).alias("leaf"))
        )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Lines of a document that are equal but for fields count once; the text of a line is read again only if
    # its leaf recurs, and only from the first document that has it.
    placed = stored(lines_of(texts).select("id", "key", "leaf", F.length("line").alias("length")))
    different = stored(placed.groupBy("key", "leaf").agg(F.count("*").alias("n"), F.min("id").alias("id")))
    leaves = stored(
        different.groupBy("leaf").agg(F.sum("n").alias("total"), F.count("*").alias("lines"))
        .filter((F.col("total") >= min_docs) & (F.col("lines") > 1)).select("leaf")
    )
    wanted = stored(different.join(leaves, "leaf"))
    first = texts.join(wanted.select("id").distinct(), "id", "left_semi")
    varied = stored(
        lines_of(first).join(wanted, ["id", "key", "leaf"]).select("leaf", "key", "line", "n").distinct()
    )
    later = stored(
        varied.select("leaf", "key", "n", F.posexplode(F.split("line", " ")).alias("at", "word"))
        .filter(F.col("at") >= depth)
    )
    common = later.groupBy("leaf", "at", "word").agg(F.sum("n").alias("uses")).filter(F.col("uses") >= min_docs)
    # The words of a template are used at least as often as the template, and what fills its fields less often.
    # So each line is a candidate for the templates that keep its words from some number of uses on.
    ranked = (
        later.join(common, ["leaf", "at", "word"])
        .groupBy("leaf", "key").agg(F.sort_array(F.collect_list(F.struct("at", "word", "uses"))).alias("words"))
        .join(varied.select("key", "leaf", (F.size(F.split("line", " ")) - depth).alias("size")), ["leaf", "key"])
        .withColumn("least", F.explode(F.array_distinct(F.col("words.uses"))))
        .withColumn("kept", F.filter("words", lambda w: w["uses"] >= F.col("least")))
        .filter(F.size("kept") >= similarity * F.col("size"))
    )
    following = stored(ranked.select("leaf", "key", F.xxhash64("leaf", "kept.at", "kept.word").alias("template")))
    # A list of similar lines in one document is no boilerplate: followers are counted by document.
    templates = (
        placed.join(following, ["leaf", "key"]).select("template", "id").distinct()
        .groupBy("template").count().filter(F.col("count") >= min_docs)
    )
    recurring = stored(
        different.filter(F.col("n") >= min_docs).select("key")
        .union(following.join(templates, "template").select("key")).distinct()
    )
    # Documents that hold a recurring line, with whether such lines make up most of them.
    sizes = texts.select("id", F.length("text").alias("size"))
    held = placed.join(recurring, "key").select("id", "key", "length").join(sizes, "id")
    document = Window.partitionBy("id")
    own = F.sum("length").over(document) <= most * F.col("size")
    held = stored(held.select(
        "id", "key", own.cast("long").alias("own"),
        F.when(own, F.xxhash64("id")).otherwise(F.bit_xor("key").over(document)).alias("content"),
    ))
    uses = stored(
        held.select("key", "own", "content").distinct()
        .groupBy("key").agg(F.count("*").alias("n"), F.sum("own").alias("own"))
    )
    shared = following.join(templates, "template").join(uses, "key").select("template", "key", "n", "own")
    usual = (F.col("own") >= min_docs) & (F.col("own") * 2 >= F.col("n"))
    frequent = shared.groupBy("template").agg(F.sum("n").alias("n"), F.sum("own").alias("own")).filter(usual)
    boilerplate = (
        uses.filter(usual).select("key").union(shared.join(frequent.select("template"), "template").select("key"))
        .distinct().withColumn("sure", F.lit(True))
    )
    found = (
        held.join(boilerplate, "key", "left").groupBy("id")
        .agg(F.collect_set("key").alias("keys"), F.collect_set(F.when(F.col("sure"), F.col("key"))).alias("sure"))
    )
    row = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id")).join(found, "id", "left")
    text = F.col("row")[text_col]
    marked = row.withColumn(
        "lines",
        F.when(F.col("keys").isNotNull(), F.zip_with(
            F.split(text, "\n", -1), _masked_lines(text),
            lambda line, masked: F.struct(line.alias("line"), F.xxhash64(masked).alias("key")),
        )),
    )

    def without(keys: str) -> Column:
        left = F.filter("lines", lambda x: ~F.array_contains(keys, x["key"]))
        return F.array_join(F.transform(left, lambda x: x["line"]), "\n")

    marked = marked.withColumn("left", without("keys"))
    own = F.length("left") >= (1 - most) * F.length(text)
    new = F.when(F.col("lines").isNull(), text).when(own, F.col("left")).otherwise(without("sure"))
    return marked.select(*(
        (new if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns
    ))
