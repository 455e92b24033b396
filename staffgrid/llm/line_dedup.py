"""Delete runs of lines that repeat earlier text, within a document or across documents.

A run counts by its total length: a repeated run of ``RUN_CHARS`` characters is deleted whole, however many lines it
has. What stands first in ``doc_id`` order is kept, so documents that come later never change what an earlier one loses.

Every line opens a window, the shortest run from it that is long enough, and closes another, the shortest such run up
to it. The smallest line hash of a window is its fingerprint. Equal windows have equal fingerprints, so only windows
whose fingerprint stands in several places can repeat. Those matches are extended to both sides of the fingerprint, to
the borders of each window, and compared whole. Overlapping windows follow each other along a repeated run and cover it
exactly, even if its parts first stood in different documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from staffgrid.session import reliable_checkpoint

#: Characters from which a repeated run counts.
RUN_CHARS = 40


def _lines(text: Column) -> Column:
    """The written lines of a text, each with the blank lines after it (the first also with those before)."""
    return F.split(text, r"\n(?=[^\n]*\S)", -1)


def _windows(run_chars: int) -> Column:
    """The windows of a text's ``lines``: start, number of lines, digest, fingerprint and the line that it is of."""
    def reach(sizes: Column) -> Column:
        """How many of the sizes it takes to be long enough; NULL if all are too few."""
        start = F.struct(F.lit(0).alias("count"), F.lit(0).alias("chars"))
        return F.aggregate(sizes, start, lambda run, size: F.when(run["chars"] >= run_chars, run).otherwise(
            F.struct((run["count"] + 1).alias("count"), (run["chars"] + size).alias("chars"))),
            lambda run: F.when(run["chars"] >= run_chars, run["count"]))

    def window(start: Column, count: Column) -> Column:
        digest = F.unhex(F.md5(F.array_join(F.slice("lines", start + 1, count), "\n").cast("binary")))
        hashes = F.slice("hashes", start + 1, count)
        return F.when(count.isNotNull(), F.struct(
            start.alias("start"), count.alias("count"), digest.alias("digest"), F.array_min(hashes).alias("fingerprint"),
            (start + F.array_position(hashes, F.array_min(hashes))).alias("at")))

    def at(i: Column) -> Column:
        # Every line has a character, so no window has more lines than it needs characters.
        before = F.least(i + 1, F.lit(run_chars))
        closing = reach(F.reverse(F.slice("sizes", i + 2 - before, before)))
        both = F.array(window(i, reach(F.slice("sizes", i + 1, run_chars))), window(i + 1 - closing, closing))
        return F.when(F.get("sizes", i) >= run_chars, F.array(window(i, F.lit(1)))).otherwise(both)

    every = F.flatten(F.transform(F.sequence(F.lit(0), F.size("lines") - 1), at))
    return F.array_distinct(F.filter(every, lambda w: w.isNotNull()))


def drop_repeated_lines(docs: DataFrame, run_chars: int = RUN_CHARS) -> DataFrame:
    """The documents with repeated runs of lines deleted from ``text``, and how many lines went (``dropped_lines``).

    White space at the end of a line does not count, and blank lines go with the line before them. All rows and
    columns stay; a text that only repeats others becomes empty, a NULL text stays NULL. Rows equal in ``doc_id`` and
    text are one document and keep the same lines. A NULL ``doc_id`` comes first in order. A column named
    ``dropped_lines`` is replaced.
    """
    docs = docs.drop("dropped_lines")
    written = F.transform(_lines(F.col("text")), lambda line: F.trim(line, F.lit(" \t\r\n\f\v")))
    lines = docs.where("text is not null").select(
        F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("document"), written.alias("lines"))
    sized = lines.withColumns({"sizes": F.transform("lines", F.length), "hashes": F.transform("lines", lambda x: F.xxhash64(x))})
    windows = reliable_checkpoint(sized.select("document", F.explode(_windows(run_chars)).alias("w")).select("document", "w.*"))

    # Both summaries are written out, so that the joins can split a line that stands in very many places.
    place = F.xxhash64("document", "at")
    repeated = reliable_checkpoint(windows.groupBy("fingerprint").agg(F.min(place).alias("one"), F.max(place).alias("other"))
                                   .where("one != other").select("fingerprint"))
    matched = windows.join(repeated, "fingerprint", "left_semi")
    firsts = reliable_checkpoint(matched.groupBy("digest").agg(
        F.min(F.struct("document", "start")).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    later = windows.join(firsts, "digest").where(F.struct("document", "start") != F.col("first"))
    runs = F.collect_set(F.sequence("start", F.col("start") + F.col("count") - 1))
    gone = later.groupBy("document").agg(F.array_distinct(F.flatten(runs)).alias("lines"))

    # Whole rows travel as one column, so that no name of theirs can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = rows.join(gone.hint("shuffle_hash"), F.col("row.doc_id").eqNullSafe(F.col("document.doc_id"))
                      & (F.xxhash64("row.text") == F.col("document.text_key")), "left")
    text, places = F.col("row.text"), F.sequence(F.lit(0), F.size(_lines(F.col("row.text"))) - 1)

    def among(chosen: Column) -> Column:
        # The outer array has the split text alone, so that it is split once and not for every line.
        return F.get(F.transform(F.array(_lines(text)), lambda own: F.transform(chosen, lambda i: F.get(own, i))), F.lit(0))

    whole = F.col("lines").isNull()
    shorter = F.array_join(among(F.array_except(places, "lines")), "\n")
    deleted = F.size(F.split(F.array_join(among(F.col("lines")), "\n"), "\n", -1))
    result = found.select("row", F.when(whole, text).otherwise(shorter).alias("text"), F.when(whole, 0).otherwise(deleted).alias("deleted"))
    return result.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
                         F.col("deleted").alias("dropped_lines"))
