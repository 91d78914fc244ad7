"""Drop boilerplate lines using a fixed-depth template tree, as in the Drain log parser (He et al., 2017).

Each line is routed to a leaf by its token count and then by its leading tokens. Tokens with digits, email
addresses and URLs are masked as variables up front. Across the distinct lines of a leaf, the positions
holding a line's rarest tokens also become variables. The result is the line's template. A template matches
every line that has its constant tokens, and counts as boilerplate if it matches in enough documents.

A log parser builds its templates incrementally. Here they are derived from counts, so they are independent of
input order and no leaf has to fit in a single task. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bannerlake.llm.columns import document_key
from bannerlake.llm.working import ScratchTables
from bannerlake.operators.joins import LookupTable, salted_join, union_all

WILDCARD = "<*>"
_VARIABLE_CHARACTER = "[0-9@/]"
_NEEDS_PATTERNS = r"[0-9@/\t\x0B\f\r]"
_VARIABLE_TOKEN = r"(?<!\S)[^\s0-9@/]*+[0-9@/]\S*+"
_CONSTANT_TOKEN = r"(?<!\S)[^\s0-9@/\p{L}]*+\p{L}[^\s0-9@/]*+(?!\S)"
# Number of earliest candidate shapes to test per template in each round. None tests unresolved templates on all.
_TRIAL_SIZES = (32, 512, None)


@dataclass(frozen=True)
class TemplateTree:
    """Parses lines and derives their templates.

    The first `leading_tokens` tokens select the leaf. Every remaining token is a field, regardless of line length.
    `similarity` is the minimum fraction of a line's tokens that must stay constant.

    Leaves with more than `shapes_per_task` distinct lines are aggregated across multiple tasks. This affects
    performance only, not the result.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    shapes_per_task: int = 512

    def parse(self, docs: DataFrame) -> DataFrame:
        """Return one row per non-blank line with its `leaf`, its hashed `fields`, and a hash of both as `shape`."""
        keyed = docs.select(document_key().alias("key"), "text")
        return self.parse_lines(
            keyed.select(
                "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
            )
        )

    def parse_lines(self, lines: DataFrame) -> DataFrame:
        """Parse already split `lines` (`key`, `number`, `line`), with the same output as `parse`."""
        line = F.col("line")
        # Lines with no words, such as rows of numbers, are treated as data and left unmasked.
        has_variables = line.rlike(_VARIABLE_CHARACTER) & line.rlike(_CONSTANT_TOKEN)
        masked = F.when(
            has_variables, F.regexp_replace(line, _VARIABLE_TOKEN, WILDCARD)
        ).otherwise(line)
        # Fast path: most lines have no variables and no whitespace other than spaces, so a plain split is enough.
        tokens = F.when(
            line.rlike(_NEEDS_PATTERNS), F.regexp_extract_all(masked, F.lit(r"\S+"), 0)
        )
        tokens = tokens.otherwise(F.array_remove(F.split(line, " "), ""))
        num_tokens = F.size("tokens")
        tokenized = lines.filter(line.rlike(r"\S")).select(
            "key", "number", tokens.alias("tokens")
        )
        field_tokens = F.slice("tokens", self.leading_tokens + 1, num_tokens)
        parsed = tokenized.select(
            "key",
            "number",
            num_tokens.alias("size"),
            F.xxhash64(num_tokens, F.slice("tokens", 1, self.leading_tokens)).alias(
                "leaf"
            ),
            F.transform(field_tokens, lambda token: F.hash(token)).alias("fields"),
        )
        return parsed.withColumn("shape", F.xxhash64("leaf", "fields"))

    def _shared_fields(self, shapes: DataFrame) -> DataFrame:
        """Collect the fields each shape shares within its leaf as `shared` (`support`, `slot`), most frequent first."""
        large_leaves = (
            shapes.groupBy("leaf").count().filter(F.col("count") > self.shapes_per_task)
        )
        large_leaf_lookup = LookupTable(large_leaves.select("leaf"), "leaf")

        def explode_slots(df: DataFrame) -> DataFrame:
            fields = df.select("shape", "leaf", "size", F.posexplode("fields"))
            return fields.select(
                "shape", "leaf", "size", F.xxhash64("leaf", "pos", "col").alias("slot")
            )

        # Repartition small leaves before exploding to avoid a separate shuffle of their tokens.
        small = explode_slots(
            large_leaf_lookup.attach(shapes, "anti").repartition("leaf")
        )
        small = small.withColumn(
            "support", F.count("*").over(Window.partitionBy("slot", "leaf"))
        ).filter("support > 1")
        large = explode_slots(large_leaf_lookup.attach(shapes, "semi")).drop("leaf")
        shared_slots = (
            large.groupBy("slot")
            .agg(F.count("*").alias("support"))
            .filter("support > 1")
        )
        slots_by_support = F.sort_array(
            F.collect_list(F.struct("support", "slot")), asc=False
        ).alias("shared")
        ranked = (
            salted_join(large, shared_slots, ["slot"])
            .groupBy("shape", "size")
            .agg(slots_by_support)
        )
        return ranked.unionByName(
            small.groupBy("shape", "leaf", "size").agg(slots_by_support).drop("leaf")
        )

    def generalize(self, shapes: DataFrame) -> DataFrame:
        """Derive a template for each of the distinct `shapes` that shares enough fields with others in its leaf.

        A field's support is the number of shapes in the leaf with the same token at that position. Returns the `slots`
        of all shared fields and, as `constants`, as many as `similarity` requires, by descending support.
        """
        min_constants = F.greatest(
            F.ceil(F.col("size") * self.similarity - self.leading_tokens - 1e-9),
            F.lit(1),
        )
        similar = self._shared_fields(shapes).filter(F.size("shared") >= min_constants)
        slots = F.col("shared.slot")
        return similar.select(
            "shape",
            slots.alias("slots"),
            F.slice(slots, 1, min_constants.cast("int")).alias("constants"),
        )


def _parse_lines_in_frequent_leaves(
    docs: DataFrame, tree: TemplateTree, min_lines: int, tables: ScratchTables
) -> DataFrame:
    """Parse lines in leaves with at least `min_lines` lines. Others cannot recur, so their fields are not hashed."""
    leaves = tables.store("leaves", tree.parse(docs).select("key", "number", "leaf"))
    frequent = (
        leaves.groupBy("leaf")
        .count()
        .filter(F.col("count") >= min_lines)
        .select("leaf")
    )
    line_numbers = (
        salted_join(leaves, frequent, ["leaf"], "semi")
        .groupBy("key")
        .agg(F.collect_set("number").alias("numbers"))
    )
    texts = docs.select(document_key().alias("key"), "text").join(
        line_numbers.hint("shuffle_hash"), "key"
    )
    selected = F.transform(
        "numbers",
        lambda number: F.struct(
            number.alias("number"), F.get("all", number).alias("line")
        ),
    )
    lines = texts.withColumn("all", F.split("text", "\n")).select(
        "key", F.inline(selected)
    )
    lines = tables.store("in-busy-leaves", tree.parse_lines(lines))
    tables.discard("leaves")
    return lines


def _matches_template() -> Column:
    return F.size(F.array_except("constants", "slots")) == 0


def _with_rarest_constants(shapes: DataFrame) -> DataFrame:
    """Add `rarest`: each shape's slots that are a template's rarest constant. Only those templates can match it."""
    rarest_slots = shapes.select(F.element_at("constants", -1).alias("slot")).distinct()
    shape_slots = salted_join(
        shapes.select("shape", F.explode("slots").alias("slot")),
        rarest_slots,
        ["slot"],
        "semi",
    )
    return (
        shape_slots.groupBy("shape")
        .agg(F.collect_list("slot").alias("rarest"))
        .join(shapes, "shape")
    )


def _explode_candidate_shapes(shapes: DataFrame) -> DataFrame:
    """Explode shapes that have document ids into one row per `slot`, the join key for template matching."""
    with_ids = shapes.filter(F.col("ids").isNotNull())
    return with_ids.select(
        "shape",
        "slots",
        "ids",
        F.array_min("ids").alias("first_id"),
        F.explode("rarest").alias("slot"),
    )


def _find_recurring_templates(
    shapes: DataFrame, tree: TemplateTree, min_documents: int, tables: ScratchTables
) -> DataFrame:
    """Return `constants`, rarest `slot` and `first_id` for templates matching in at least `min_documents` documents.

    Shapes are tested in order of their first document id, so once a template reaches the threshold, later shapes
    cannot change the result. This avoids an all-pairs comparison within large groups of near-duplicates.
    """
    candidates = _explode_candidate_shapes(shapes)
    templates = (
        shapes.select("constants", F.element_at("constants", -1).alias("slot"))
        .dropna()
        .distinct()
    )
    slot_window = Window.partitionBy("slot").orderBy("first_id", "shape")
    results = []
    for limit in _TRIAL_SIZES:
        if limit:
            earliest = candidates.withColumn(
                "turn", F.row_number().over(slot_window)
            ).filter(F.col("turn") <= limit)
            pairs = salted_join(
                templates, earliest, ["slot"], rows_per_salt=tree.shapes_per_task
            )
        else:
            pairs = salted_join(
                candidates, templates, ["slot"], rows_per_salt=tree.shapes_per_task
            )
        matched = pairs.filter(_matches_template()).select(
            "constants", "slot", F.explode("ids").alias("doc_id")
        )
        doc_counts = matched.groupBy("constants", "slot")
        doc_counts = doc_counts.agg(
            F.count_distinct("doc_id").alias("documents"),
            F.min("doc_id").alias("first_id"),
        )
        results.append(
            tables.store(
                f"templates-{limit}",
                doc_counts.filter(F.col("documents") >= min_documents),
            )
        )
        if not limit:
            break
        truncated_slots = (
            candidates.groupBy("slot")
            .count()
            .filter(F.col("count") > limit)
            .select("slot")
        )
        unresolved = templates.join(truncated_slots, "slot", "semi").join(
            results[-1], "constants", "anti"
        )
        templates = tables.store(f"unsettled-{limit}", unresolved)
        if templates.isEmpty():
            break
        candidates = _explode_candidate_shapes(shapes).join(
            templates.select("slot").distinct(), "slot", "semi"
        )
    return union_all(results)


def _find_recurring_shapes(
    shapes: DataFrame, templates: DataFrame, min_documents: int
) -> DataFrame:
    """Return each `shape` that recurs or matches one of `templates`, with `first_id` if a template first occurs there.

    One match is enough, so a shape whose own template recurs is only tested against templates with its `first_id`.
    """

    def filter_matching_shapes(df: DataFrame, *join_keys: str) -> DataFrame:
        aliased_templates = templates.select(
            "constants", *(F.col(name).alias(f"its_{name}") for name in join_keys)
        )
        join_conditions = [F.col(name) == F.col(f"its_{name}") for name in join_keys]
        return _explode_candidate_shapes(df).join(
            aliased_templates, [*join_conditions, _matches_template()], "semi"
        )

    exact_duplicates = shapes.filter(
        F.col("constants").isNull() & (F.size("ids") >= min_documents)
    )
    similar = shapes.dropna(subset=["constants", "ids"]).withColumn(
        "template", F.xxhash64("constants")
    )
    recurring = templates.select(F.xxhash64("constants").alias("template"))
    matches = [
        exact_duplicates.select("shape", F.array_min("ids").alias("first_id")),
        similar.join(recurring, "template", "semi").select("shape"),
        filter_matching_shapes(
            similar.join(recurring, "template", "anti"), "slot"
        ).select("shape"),
        filter_matching_shapes(similar, "slot", "first_id").select("shape", "first_id"),
    ]
    return union_all(matches).groupBy("shape").agg(F.max("first_id").alias("first_id"))


def _find_recurring_lines(
    docs: DataFrame, tree: TemplateTree, min_documents: int, tables: ScratchTables
) -> DataFrame:
    """Return the `key` and `number` of lines matching a recurring template; `first_id` marks its first document."""
    lines = _parse_lines_in_frequent_leaves(docs, tree, min_documents, tables)
    shapes = tables.store(
        "shapes", lines.select("shape", "leaf", "size", "fields").distinct()
    )
    similar = tables.store("similar", tree.generalize(shapes))

    # The first `min_documents` ids per shape are enough to tell whether a template recurs and where it first occurs.
    doc_rank = F.row_number().over(Window.partitionBy("shape").orderBy("doc_id"))
    doc_ids = (
        lines.select("shape", "key.doc_id")
        .dropna()
        .distinct()
        .withColumn("turn", doc_rank)
    )
    doc_ids = (
        doc_ids.filter(F.col("turn") <= min_documents)
        .groupBy("shape")
        .agg(F.collect_list("doc_id").alias("ids"))
    )
    enriched = tables.store(
        "described", doc_ids.join(_with_rarest_constants(similar), "shape", "full")
    )
    tables.discard("shapes", "similar")

    recurring_shapes = _find_recurring_shapes(
        enriched,
        _find_recurring_templates(enriched, tree, min_documents, tables),
        min_documents,
    )
    recurring = tables.store(
        "recurring",
        salted_join(
            lines.select("key", "number", "shape"), recurring_shapes, ["shape"]
        ),
    )
    trial_tables = (
        f"{name}-{limit}"
        for name in ("templates", "unsettled")
        for limit in _TRIAL_SIZES
    )
    tables.discard("in-busy-leaves", "described", *trial_tables)
    return recurring


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 3,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Remove lines from `docs` (`doc_id`, `text`) that match a template found in at least `min_documents` documents.

    Returns all rows and columns, with the remaining lines in `text` and the zero-based numbers of removed lines
    in `dropped_lines`, overwriting any existing column of that name. With `keep_first`, the document with the
    smallest id keeps a template's lines, so one copy of heavily duplicated text is retained.

    Lines are split on line feeds. Blank lines are always kept, null text stays null, and text with every line
    removed becomes empty. Documents are counted by distinct id, so duplicate rows and lines repeated within a
    document count once, and rows with a null id are cleaned but not counted. Empty input produces empty output.
    """
    if min_documents < 2:
        raise ValueError("A template must recur in at least two documents.")
    tables = ScratchTables(docs.sparkSession, "lines")
    recurring = _find_recurring_lines(docs, tree, min_documents, tables)
    if keep_first:
        recurring = recurring.filter(
            F.coalesce(F.col("first_id") != F.col("key.doc_id"), F.lit(True))
        )
    dropped_by_doc = recurring.groupBy("key").agg(
        F.sort_array(F.collect_set("number")).alias("gone")
    )

    df = docs.select(document_key().alias("key"), F.struct("*").alias("document"))
    # This side grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    df = df.join(dropped_by_doc.hint("shuffle_hash"), "key", "left")
    df = df.withColumn(
        "lines", F.when(F.col("gone").isNotNull(), F.split("document.text", "\n"))
    )
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.coalesce(
        F.array_join(F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"),
        "document.text",
    )
    dropped_indices = F.coalesce("gone", F.array().cast("array<int>"))
    cleaned = (
        F.col("document")
        .withField("text", text)
        .withField("dropped_lines", dropped_indices)
    )
    return df.select(cleaned.alias("document")).select("document.*")
