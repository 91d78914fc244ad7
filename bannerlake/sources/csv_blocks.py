"""Split large CSV files across tasks, even when quoted fields contain line breaks.

Spark's text reader splits a file into blocks of whole lines, but cannot tell whether a block starts inside
a quoted field. Each block is therefore reduced to its quote state transition, the transitions are chained
across the file, and each block then assembles its own lines into records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from bannerlake.files import literally

# As in Spark's CSV reader, a field is quoted only if its first character is a quote.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^;]*+'
_COMPLETE_RECORD = rf"\A{_FIELD}(?:;{_FIELD})*+\z"
_BLOCK_COLUMNS = ["file_path", "file_block_start", "file_block_length"]


def read_lines(spark: SparkSession, paths: list[str], line_end: str) -> DataFrame:
    """Read files whose records end in `line_end` (LF or CRLF) as lines, each with its block and `position` in it.

    `opens` is 1 if the line ends inside quotes when it starts outside them, and 0 otherwise. `settles` is true if
    the line ends in the same quote state regardless of its starting state.
    """
    text = F.col("value")
    if line_end == "\r\n":
        text = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
            text
        )
    lines_df = spark.read.text(list(map(literally, paths)), lineSep="\n").select(
        *(f"_metadata.{name}" for name in _BLOCK_COLUMNS),
        F.monotonically_increasing_id().alias("position"),
        text.alias("text"),
    )
    has_quote = F.col("text").contains('"')
    opens_quote = has_quote & ~F.col("text").rlike(_COMPLETE_RECORD)
    closes_quote = has_quote & F.concat(F.lit('"'), "text").rlike(_COMPLETE_RECORD)
    return lines_df.withColumns(
        {"opens": opens_quote.cast("int"), "settles": opens_quote != closes_quote}
    )


def can_parse_line_by_line(lines_df: DataFrame) -> bool:
    """Return whether Spark's single-line CSV mode is safe to use. It also skips blank lines and splits on CR."""
    text = F.col("text")
    is_blank = (text < "!") & text.rlike(r"\A[\x00- ]++\z")
    return lines_df.filter(
        (F.col("opens") == 1) | text.contains("\r") | is_blank
    ).isEmpty()


def _with_quote_state(
    transitions_df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add `begins_quoted` and `ends_quoted` flags (1 or 0) to each line or block, starting from `initial_state`."""
    opens_quote = F.col("opens")
    resets_state = F.col("settles")
    prior_opens = F.col("_opened")
    opens_at_reset = F.max(F.when(resets_state, prior_opens)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        transitions_df.withColumn(
            "_opened", F.sum(opens_quote).over(window) - opens_quote
        )
        .withColumn(
            "begins_quoted",
            (prior_opens - F.coalesce(opens_at_reset, -initial_state)) % 2,
        )
        .withColumn(
            "ends_quoted",
            F.when(resets_state, opens_quote).otherwise(
                (F.col("begins_quoted") + opens_quote) % 2
            ),
        )
        .drop("_opened")
    )


def _block_quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute whether each block starts inside quotes. Only lines that affect the quote state are shuffled."""
    position = F.when(
        (F.col("opens") == 1) | F.col("settles"), F.col("position")
    ).otherwise(-1)
    transitions_df = lines_df.select(
        *_BLOCK_COLUMNS, position.alias("position"), "opens", "settles"
    ).distinct()
    blocks_df = (
        _with_quote_state(
            transitions_df,
            Window.partitionBy(*_BLOCK_COLUMNS).orderBy("position"),
            F.lit(0),
        )
        .groupBy(*_BLOCK_COLUMNS)
        .agg(
            F.max_by("ends_quoted", "position").alias("opens"),
            F.bool_or("settles").alias("settles"),
        )
    )
    states_df = _with_quote_state(
        blocks_df, Window.partitionBy("file_path").orderBy("file_block_start"), F.lit(0)
    )
    return states_df.select(
        *_BLOCK_COLUMNS, F.col("begins_quoted").alias("block_state")
    )


def _concat_ordered_text(*sort_columns: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*sort_columns, "text")))["text"], "\n"
    ).alias("text")


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into one `text` row per record, skipping file headers and empty lines between records.

    A `piece` is a record's fragment within one block. Only boundary fragments, three at most, are merged across blocks.
    """
    block_window = Window.partitionBy(*_BLOCK_COLUMNS).orderBy("position")
    starts_record = F.col("begins_quoted") == 0
    ends_record = F.col("ends_quoted") == 0
    block_mismatch_error = F.raise_error(
        "A CSV file or the size of its blocks changed while it was read"
    ).cast("long")
    block_lines_df = lines_df.repartition(*_BLOCK_COLUMNS).join(
        F.broadcast(_block_quote_states(lines_df)), _BLOCK_COLUMNS, "left"
    )
    numbered_df = (
        _with_quote_state(
            block_lines_df,
            block_window,
            F.coalesce("block_state", block_mismatch_error),
        )
        .filter(~starts_record | (F.col("text") != ""))
        .withColumn("piece", F.count_if(starts_record).over(block_window))
    )
    is_interior = (F.col("piece") > 1) & ends_record
    fragments_df = (
        numbered_df.filter(~(starts_record & is_interior))
        .groupBy(*_BLOCK_COLUMNS, "piece")
        .agg(
            _concat_ordered_text("position"),
            *(F.min(name).alias(name) for name in ("begins_quoted", "ends_quoted")),
        )
        .withColumn("inner", F.when(is_interior, F.struct("file_block_start", "piece")))
    )
    file_window = Window.partitionBy("file_path", "inner").orderBy(
        "file_block_start", "piece"
    )
    assembled_df = (
        fragments_df.withColumn("record", F.count_if(starts_record).over(file_window))
        .filter(F.col("inner").isNotNull() | (F.col("record") > 1))
        .groupBy("file_path", "inner", "record")
        .agg(_concat_ordered_text("file_block_start"))
    )
    return (
        numbered_df.filter(starts_record & is_interior)
        .select("text")
        .union(assembled_df.select("text"))
    )
