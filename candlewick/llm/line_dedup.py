"""Deduplicate repeated runs of lines within and across documents, keeping the first occurrence.

Each line is mapped to an id, and each document to a sequence of ids. In the suffix array of those
sequences, all occurrences of a run are adjacent and form an LCP (longest common prefix) interval
(Abouelhoda et al., "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004). The minimum LCP in
the interval gives the maximal repeat, and all but its earliest occurrence are removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.columns import WHITE_SPACE
from candlewick.llm.joins import join_lookup_table
from candlewick.llm.suffix_array import with_rank, sort_suffixes
from candlewick.operators.ordered import (
    ROW_NO,
    earlier_rows,
    with_row_numbers,
    rows_so_far,
)
from candlewick.operators.quality import duplicate_keys
from candlewick.operators.skew import lookup_join, split_hot_groups
from candlewick.sources.scratch import materialize, materialize_step

MIN_CHARS = 20

# "version" is a hash of the text that distinguishes rows with the same id.
_DOCUMENT_KEY = ["doc_no", "version"]
_SEGMENT_KEY = [*_DOCUMENT_KEY, "stretch"]
_DIGEST_KEY = ["digest_a", "digest_b"]


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Remove duplicate runs of lines and return ``doc_id, text, cuts`` for each row.

    A line is removed if it is part of a run of at least ``min_lines`` consecutive lines, totalling
    at least ``min_chars`` characters, that also starts earlier: in a document with a smaller id, or
    earlier in the same document. The first occurrence is always kept, and a short line such as
    ``}`` is only removed as part of a longer run.

    Lines are trimmed before comparison. Blank lines are treated as part of the preceding line.
    ``cuts`` lists the removed ranges in order as ``line_no`` (zero-based), ``n_lines`` and
    ``source_doc_id``, the document with the earliest occurrence of the range's first run.

    No rows are dropped; a row with all its lines removed has an empty text. Null and empty texts
    are unchanged. A null id is treated as the maximum bigint. Rows with the same id and text count
    as one document and get the same result; different texts with the same id are ordered by hash.
    Texts and runs may have any length. Other columns are ignored, and empty input returns no rows.
    """
    return _remove_repeated_runs(docs, min_chars, min_lines).select(
        "row.doc_id", "text", "cuts"
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedup_lines` and drop the documents that become blank."""
    deduped = _remove_repeated_runs(docs, min_chars, min_lines).where("NOT is_emptied")
    row = F.col("row").withField("text", F.col("text"))
    return deduped.select(row.alias("row")).select("row.*")


def _remove_repeated_runs(docs: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Return each input ``row`` as a struct, with its new ``text``, ``cuts`` and ``is_emptied``."""
    if min(min_chars, min_lines) < 1:
        raise ValueError("a run has at least one line and one character")
    cuts = materialize_step(
        lambda df: _merge_runs(_find_duplicate_runs(df, min_chars, min_lines)), docs
    )
    sorted_cuts = F.sort_array(
        F.collect_list(F.struct("line_no", "n_lines", "source_doc_id"))
    )
    n_removed = F.sum("n_lines").alias("n_cut")
    cuts_by_doc = cuts.groupBy(_DOCUMENT_KEY).agg(sorted_cuts.alias("cuts"), n_removed)
    rows = docs.select(F.struct("*").alias("row"), *_document_key())
    joined = join_lookup_table(
        rows, cuts_by_doc, _DOCUMENT_KEY, "left", size=cuts.count()
    )

    text = F.col("row.text")
    lines = F.col("lines")
    has_cuts = F.col("cuts").isNotNull()
    cut_ranges = F.transform(
        "cuts", lambda cut: F.sequence(cut.line_no, cut.line_no + cut.n_lines - 1)
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.flatten(cut_ranges)
    )
    deduped_text = F.concat_ws(
        "\n", F.transform(retained_indices, lambda line_no: lines[line_no])
    )
    n_nonblank = F.size(_split_lines(F.btrim(text, F.lit(WHITE_SPACE))))
    return joined.withColumn("lines", F.when(has_cuts, _split_lines(text))).select(
        "row",
        F.when(has_cuts, deduped_text).otherwise(text).alias("text"),
        F.coalesce("cuts", F.array()).alias("cuts"),
        (has_cuts & (F.col("n_cut") == n_nonblank)).alias("is_emptied"),
    )


def _document_key() -> list[Column]:
    doc_no = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [doc_no.alias("doc_no"), F.xxhash64("text").alias("version")]


def _split_lines(text: Column) -> Column:
    return F.split(text, r"\n(?=[^\S\n]*+\S)")


def _find_duplicate_runs(docs: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Find the start of each maximal repeat of ``n_lines`` that occurs earlier, at ``source``."""
    lines = _with_run_lengths(_repeated_lines(docs), min_chars, min_lines)
    sorted_suffixes = sort_suffixes(lines, _SEGMENT_KEY)
    position = F.struct(*_DOCUMENT_KEY, "line_no")
    suffixes = sorted_suffixes.suffixes.where("shortest IS NOT NULL")
    distinct_suffixes = suffixes.groupBy(
        "ranks", "remaining", "shortest", "longest"
    ).agg(F.min(position).alias("source"), F.count("*").alias("n_copies"))
    repeats = materialize(
        _maximal_repeats(sorted_suffixes.suffix_array(distinct_suffixes))
    )
    return suffixes.join(repeats, "ranks").where(F.col("source") < position)


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, each with its id and contiguous segment.

    A repeated run cannot contain a unique line, so only these segments need suffix sorting.
    """
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    lines = materialize(
        docs.select(*_document_key(), "text")
        .select(
            *_DOCUMENT_KEY,
            F.posexplode_outer(_split_lines(F.col("text"))).alias("line_no", "line"),
        )
        .select(
            *_DOCUMENT_KEY,
            "line_no",
            F.length(trimmed).alias("chars"),
            *(
                F.xxhash64(F.lit(col_name), trimmed).alias(col_name)
                for col_name in _DIGEST_KEY
            ),
        )
    ).where("chars > 0")
    line_ids = with_rank(duplicate_keys(lines, _DIGEST_KEY).select(_DIGEST_KEY))
    repeated = (
        lines.join(line_ids, _DIGEST_KEY)
        .drop(*_DIGEST_KEY)
        .repartition(*_DOCUMENT_KEY)
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(_DOCUMENT_KEY).orderBy("line_no")
    )
    return repeated.withColumn("stretch", F.col("line_no") - row_number)


def _with_run_lengths(lines: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Add the range of run lengths to check for the run starting at each line.

    ``shortest`` is the minimum length that meets both thresholds, or null if none does. Beyond
    ``longest``, the run starting at the next line qualifies on its own and covers the later lines.
    """
    segment_window = Window.partitionBy(_SEGMENT_KEY)
    line_window = segment_window.orderBy("line_no")
    line_stats = lines.withColumns(
        {
            "offset": F.sum("chars").over(rows_so_far(line_window)) - F.col("chars"),
            "all_chars": F.sum("chars").over(segment_window),
            "length": F.count("*").over(segment_window).cast("int"),
            "remaining": F.max("line_no").over(segment_window) - F.col("line_no") + 1,
        }
    )
    lines_needed = F.count("*").over(
        segment_window.orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    remaining_chars = F.col("all_chars") - F.col("offset")
    meets_thresholds = (remaining_chars >= min_chars) & (
        F.col("remaining") >= min_lines
    )
    shortest = F.when(
        meets_thresholds, F.greatest(lines_needed.cast("int"), F.lit(min_lines))
    )
    longest = F.greatest(
        "shortest", F.coalesce(F.lead("shortest").over(line_window), "remaining")
    )
    with_bounds = line_stats.withColumn("shortest", shortest).withColumn(
        "longest", longest
    )
    return with_bounds.drop("chars", "offset", "all_chars")


def _maximal_repeats(suffix_array: DataFrame) -> DataFrame:
    """Return ``ranks, n_lines, source`` per suffix and LCP interval with multiple occurrences."""
    is_interval_start = F.col("lcp") < F.col("depth")
    by_depth = suffix_array.withColumnRenamed(ROW_NO, "position").withColumn(
        "depth", F.explode(F.sequence("shortest", "longest"))
    )
    ordered = with_row_numbers(
        split_hot_groups(by_depth, ["head", "depth"]), ["position"]
    )
    members = materialize(
        ordered.running_sum(is_interval_start.cast("long"), "interval").rows()
    )

    interval_key = ["head", "depth", "interval"]
    prefix_length = F.when(is_interval_start, F.col("remaining")).otherwise(
        F.col("lcp")
    )
    intervals = members.groupBy(interval_key).agg(
        F.min(prefix_length).alias("n_lines"),
        F.min("source").alias("source"),
        F.sum("n_copies").alias("n_copies"),
    )
    repeats = intervals.where("n_copies > 1")
    joined = lookup_join(
        members.select(*interval_key, "ranks"), repeats, interval_key, "inner"
    )
    return joined.select("ranks", "n_lines", "source")


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs within each document."""
    window = Window.partitionBy(_DOCUMENT_KEY).orderBy("line_no", F.desc("n_lines"))
    end = F.col("line_no") + F.col("n_lines")
    is_start = F.coalesce(
        F.col("line_no") > F.max(end).over(earlier_rows(window)), F.lit(True)
    )
    return (
        runs.withColumn(
            "opening", F.when(is_start, F.struct("line_no", "source.doc_no"))
        )
        .withColumn("opening", F.max("opening").over(window))
        .groupBy(*_DOCUMENT_KEY, "opening")
        .agg((F.max(end) - F.min("line_no")).alias("n_lines"))
        .withColumn("source_doc_id", F.col("opening.doc_no"))
        .select(*_DOCUMENT_KEY, "opening.line_no", "n_lines", "source_doc_id")
    )
