"""Block-atomic bulk loading of staged tab-delimited lines into the six shop tables.

Blocks are taken in target order (parents first) and then by block number. A block lands whole
or not at all: it fails if any of its lines is bad, names a parent line that did not load, or if
a unique key repeats within it or matches a block loaded earlier. Lines keep their ``line_id`` as
the row key, and foreign key fields hold the parent's ``line_id``.

Uniqueness across blocks makes outcomes order dependent, so for each target they are found by a
fixpoint: each pass re-decides every block given the previous pass's outcomes. A block clashes
when one of its keys already lies in an earlier loaded block, i.e. when the smallest loaded block
number of that key (an aggregation, reduced map-side) is below its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import DEFAULT_AS_OF, ts_ntz
from emporia.functions.joins import has_rows
from emporia.operators.inserts import conform
from emporia.schema import LOAD_COLUMNS, SPECS
from emporia.session import ensure_checkpoint_dir
from emporia.sources.tsv import parse_load_lines

LOAD_ORDER = ("users", "categories", "products", "order_headers", "order_items", "payments")

# Unique keys checked between blocks, per target.
UNIQUE_KEYS = {"users": "email", "categories": "name", "products": "sku", "payments": "order_id"}


def _decide_unique(lines: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Per block: loaded, given static line outcomes and uniqueness within and across blocks.

    Also returns the (key value, block_no) pairs that break uniqueness under the final outcomes:
    repeated within their block, or already present in an earlier loaded block.
    """
    pairs = lines.filter(F.col(key).isNotNull()).groupBy(key, "block_no").agg(F.count(F.lit(1)).alias("_n"))
    # Only keys that lines share can fail a block, so later passes look at no others.
    shared = pairs.groupBy(key).agg(F.sum("_n").alias("_all")).filter(F.col("_all") > 1).select(key)
    pairs = pairs.join(shared, key).checkpoint()
    repeated = pairs.filter(F.col("_n") > 1).select(key, "block_no")
    pairs = pairs.select(key, "block_no")
    static = (
        _decide_simple(lines)
        .join(repeated.select("block_no").distinct().withColumn("_dup", F.lit(True)), "block_no", "left")
        .select("block_no", "lines", (F.col("loaded") & F.col("_dup").isNull()).alias("static_ok"))
    )
    state = static.withColumns({"loaded": F.col("static_ok"), "changed": F.lit(True)}).checkpoint()
    while True:
        first = pairs.join(state.filter("loaded"), "block_no").groupBy(key).agg(F.min("block_no").alias("_first"))
        clashing = pairs.join(first, key).filter(F.col("block_no") > F.col("_first")).select(key, "block_no")
        if not has_rows(state.filter("changed")):
            return state.select("block_no", "lines", "loaded"), repeated.unionByName(clashing).distinct().checkpoint()
        clash = clashing.select("block_no").distinct().withColumn("_clash", F.lit(True))
        now = F.col("static_ok") & F.col("_clash").isNull()
        state = (
            state.join(clash, "block_no", "left")
            .select("block_no", "lines", "static_ok", now.alias("loaded"), (now != F.col("loaded")).alias("changed"))
            .checkpoint()
        )


def _decide_simple(lines: DataFrame) -> DataFrame:
    return lines.groupBy("block_no").agg(
        F.count(F.lit(1)).alias("lines"), (F.max(F.col("bad").cast("int")) == 0).alias("loaded")
    )


def bulk_load_tables(
    copy_lines: DataFrame, as_of: str = DEFAULT_AS_OF
) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Load staged lines block by block. Returns (block report, the six loaded tables, rejects).

    The report has one row per (target, block_no): lines, loaded_rows (all or 0) and loaded.
    Rejects list each line that fails its block (target, block_no, line_id, reason): its own
    fault first (field count, type, NOT NULL, length, CHECK), then ``foreign_key:<col>`` for a
    parent line that did not load, then ``unique:<col>`` for a key repeated within the block or
    already loaded by an earlier block.
    """
    ensure_checkpoint_dir(copy_lines.sparkSession)
    fk_parent = {
        "products": {"category_id": "categories"},
        "order_headers": {"user_id": "users"},
        "order_items": {"order_id": "order_headers", "product_id": "products"},
        "payments": {"order_id": "order_headers"},
    }
    loaded_ids: dict[str, DataFrame] = {}
    reports = []
    rejects = []
    tables: dict[str, DataFrame] = {}
    for target in LOAD_ORDER:
        spec = SPECS[target]
        parsed = parse_load_lines(copy_lines.filter(F.col("target") == target), target)
        fk_failures = []
        for col, parent in fk_parent.get(target, {}).items():
            parents = loaded_ids[parent].select(F.col("line_id").alias(f"_fk_{col}"))
            parsed = parsed.join(parents, parsed[col] == parents[f"_fk_{col}"], "left")
            fk_failures.append(
                F.when(F.col(col).isNotNull() & F.col(f"_fk_{col}").isNull(), F.lit(f"foreign_key:{col}"))
            )
        fk_reason = F.coalesce(*fk_failures) if fk_failures else F.lit(None).cast("string")
        parsed = parsed.withColumn("fk_reason", fk_reason)
        parsed = parsed.withColumn(
            "bad", F.col("bad_reason").isNotNull() | F.col("fk_reason").isNotNull()
        ).persist()
        line_reason = F.coalesce(F.col("bad_reason"), F.col("fk_reason"))
        if target in UNIQUE_KEYS:
            key = UNIQUE_KEYS[target]
            blocks, breaking = _decide_unique(parsed, key)
            flagged = breaking.withColumn("_breaks", F.lit(True))
            with_unique = parsed.join(flagged, [key, "block_no"], "left")
            line_reason = F.coalesce(line_reason, F.when(F.col("_breaks"), F.lit(f"unique:{key}")))
        else:
            blocks = _decide_simple(parsed).checkpoint(eager=True)
            with_unique = parsed
        rejects.append(
            with_unique.select(
                F.lit(target).alias("target"),
                F.col("block_no").cast("int").alias("block_no"),
                "line_id",
                line_reason.alias("reason"),
            )
            .filter(F.col("reason").isNotNull())
            .checkpoint(eager=True)
        )
        reports.append(
            blocks.select(
                F.lit(target).alias("target"),
                F.col("block_no").cast("int").alias("block_no"),
                F.col("lines").cast("bigint").alias("lines"),
                F.when(F.col("loaded"), F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("loaded_rows"),
                "loaded",
            )
        )
        rows = parsed.join(blocks.filter("loaded").select("block_no"), "block_no", "left_semi")
        rows = rows.select(F.col("line_id").alias(spec.key), *LOAD_COLUMNS[target]).checkpoint(eager=True)
        parsed.unpersist()
        loaded_ids[target] = rows.select(F.col(spec.key).alias("line_id"))
        table = conform(rows, spec, as_of)
        if target == "order_items":
            table = table.withColumn("subtotal", (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)"))
        if target == "payments":
            table = table.withColumn("paid_at", ts_ntz(as_of))
        tables[target] = table.select(*spec.names)
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    rejected = rejects[0]
    for r in rejects[1:]:
        rejected = rejected.unionByName(r)
    return report, tables, rejected
