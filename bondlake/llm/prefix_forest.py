"""The tree of beginnings that conversations share, and the tokens that storing each beginning once saves.

A conversation may start with another one's first turns (a branch, or a retried answer). It is never put
together: a sequence of turns is known by its product in a field of about 2^127 elements, and products
compose. The product of a rebuilt beginning follows from that of the head, that of the conversation's own
turns, and how many turns follow the head. Only products, turn counts and references to the stored turns
(SHA-256 of role and text) are joined and grouped; sequences count as equal if products and references are.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from bondlake.llm.quality import words
from bondlake.session import run_folder

FIELD = 2**127 - 1
BASE = 0x5851F42D4C957F2D14057B7EF767814F
_BACK = pow(BASE, -1, FIELD)
#: The product of no turns.
NONE = bytes(16)
#: Conversation ids are joined to text in groups of 2^16 consecutive ones.
_IDS_TOGETHER = 16


def _value(reference: bytes) -> int:
    return int.from_bytes(reference[:16], "big") % FIELD


def _number(product: bytes | None) -> int:
    return int.from_bytes(product or b"", "big")


def _with_head(products: pd.Series, old: pd.Series, new: pd.Series, after: pd.Series) -> pd.Series:
    """Products of sequences whose first turns are replaced; `after` turns follow them."""
    return pd.Series([
        ((_number(p) + (_number(b) - _number(a)) * pow(BASE, int(n), FIELD)) % FIELD).to_bytes(16, "big")
        for p, a, b, n in zip(products, old, new, after)
    ], dtype=object)


def _without_last(products: pd.Series, references: pd.Series) -> pd.Series:
    return pd.Series([((_number(p) - _value(r)) * _BACK % FIELD).to_bytes(16, "big") for p, r in zip(products, references)], dtype=object)


with_head = F.pandas_udf(_with_head, BinaryType())
without_last = F.pandas_udf(_without_last, BinaryType())


def _running_products(it):
    """Within one part of the sorted turns: each turn's place in its conversation, and the product up to it."""
    conversation, product, at = None, 0, 0
    for batch in it:
        places, products = [], []
        for conv_id, reference in zip(batch.column("conv_id").to_pylist(), batch.column("reference").to_pylist()):
            if conv_id != conversation:
                conversation, product, at = conv_id, 0, 0
            product, at = (product * BASE + _value(reference)) % FIELD, at + 1
            places.append(at)
            products.append(product.to_bytes(16, "big"))
        yield batch.append_column("place", pa.array(places, pa.int64())).append_column("product", pa.array(products, pa.binary()))


def _carried(it):
    """For conversations cut over several parts of the sorted turns: what stands before each part."""
    for batch in it:
        out = []
        for conv_id, parts in zip(batch.column("conv_id").to_pylist(), batch.column("parts").to_pylist()):
            product, n = 0, 0
            for part in parts:
                out.append((conv_id, part["part"], n, product.to_bytes(16, "big")))
                product = (product * pow(BASE, part["place"], FIELD) + _number(part["product"])) % FIELD
                n += part["place"]
        columns = zip(*out) if out else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.binary()))], ["conv_id", "part", "earlier", "before"]
        )


def index_turns(conversations: DataFrame, folder: str) -> DataFrame:
    """`conv_id`, `place` (from 1), `product`, `reference` and `n_words` of every turn.

    Turns are sorted over all tasks, so a conversation of any length is cut where a task's share ends.
    """
    spark = conversations.sparkSession
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    reference = F.unhex(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    order = ["conv_id", "turn", "role", "text"]
    conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role, text).repartitionByRange(*order).sortWithinPartitions(
        *order
    ).select(
        "conv_id", F.spark_partition_id().alias("part"), reference.alias("reference"), F.size(words(F.col("text"))).cast("long").alias("n_words")
    ).mapInArrow(_running_products, "conv_id long, part int, reference binary, n_words long, place long, product binary").write.parquet(f"{folder}/parts")
    turns = spark.read.parquet(f"{folder}/parts")
    ends = turns.groupBy("conv_id", "part").agg(F.max(F.struct("place", "product")).alias("end"))
    cut = ends.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "end.place", "end.product"))).alias("parts")).filter(F.size("parts") > 1)
    carried = cut.mapInArrow(_carried, "conv_id long, part int, earlier long, before binary")
    place = F.coalesce("earlier", F.lit(0)) + F.col("place")
    whole = F.when(F.col("before").isNull(), F.col("product")).otherwise(with_head("product", F.lit(NONE), "before", "place"))
    turns.join(carried, ["conv_id", "part"], "left").select(
        "conv_id", place.alias("place"), whole.alias("product"), "reference", "n_words"
    ).write.parquet(f"{folder}/turns")
    return spark.read.parquet(f"{folder}/turns")


def _ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted ids at each node; the list is read in order, never held."""

    def digests(it):
        node, digest = None, None
        for batch in it:
            out = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "product", "ids"))):
                if key != node:
                    if node:
                        out.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield table(out)
        yield table([(*node, digest.hexdigest())] if node else [])

    def table(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.binary(), pa.string()))], ["depth", "product", "ends_sha256"]
        )

    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    grouped = ends.groupBy("depth", "product", F.shiftright("conv_id", _IDS_TOGETHER).alias("ids_from")).agg(joined.alias("ids"))
    return grouped.repartition("depth", "product").sortWithinPartitions("depth", "product", "ids_from").mapInArrow(
        digests, "depth long, product binary, ends_sha256 string"
    )


def _subtree_sums(shared: DataFrame, folder: str) -> DataFrame:
    """`n_leaves` and `saved_tokens` of whole subtrees, for nodes that know their own and their parent.

    In each turn a node hands what it has gathered to the ancestor twice as far up as before, so a tree of
    depth d takes log2(d) turns. The root takes no part.
    """
    spark = shared.sparkSession
    shared.withColumn("above", F.when(F.col("depth") > 1, F.col("parent"))).drop("parent").write.parquet(f"{folder}/sums0")
    state = spark.read.parquet(f"{folder}/sums0")
    deepest, step = state.agg(F.max("depth")).first()[0] or 0, 1
    while step < deepest:
        up = state.filter("above is not null").select((F.col("depth") - step).alias("depth"), F.col("above").alias("product"), "n_leaves", "saved_tokens")
        given = up.groupBy("depth", "product").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        onward = state.select((F.col("depth") + step).alias("depth"), F.col("product").alias("above"), F.col("above").alias("next"))
        state.join(given, ["depth", "product"], "left").join(onward.filter("next is not null"), ["depth", "above"], "left").select(
            "depth", "product",
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"), F.col("next").alias("above"),
        ).write.parquet(f"{folder}/sums{2 * step}")
        step *= 2
        state = spark.read.parquet(f"{folder}/sums{step}")
    return state.drop("above")


def _members(turns: DataFrame, heads: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every turn of every rebuilt conversation as a node it belongs to, and where each conversation ends."""
    spark = turns.sparkSession
    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("n"))
    plan = (
        lengths.join(heads, "conv_id", "left")
        .select("conv_id", "n", F.coalesce("head_id", "conv_id").alias("head_id"), F.coalesce("head_turns", F.lit(0)).cast("long").alias("dropped"))
        .join(lengths.toDF("head_id", "n_head"), "head_id", "left")
        .withColumn("kept", F.least("dropped", F.coalesce("n_head", F.lit(0))))
    )
    at = lambda conv, place, product: turns.select(F.col("conv_id").alias(conv), F.col("place").alias(place), F.col("product").alias(product))
    plan.join(at("conv_id", "dropped", "old"), ["conv_id", "dropped"], "left").join(at("head_id", "kept", "new"), ["head_id", "kept"], "left").write.parquet(
        f"{folder}/plan"
    )
    plan = spark.read.parquet(f"{folder}/plan")
    # Conversations with the same head are counted before they meet its turns.
    by_head = plan.filter("kept > 0").groupBy("head_id", "kept").agg(F.count("*").alias("members"), F.min("conv_id").alias("first_id"))
    in_heads = turns.withColumnRenamed("conv_id", "head_id").join(by_head, "head_id").filter("place <= kept").select(
        F.col("place").alias("depth"), "product", "reference", "n_words", "members", "first_id"
    )
    after = F.col("place") - F.col("dropped")
    turns.join(plan.select("conv_id", "n", "dropped", "kept", "old", "new"), "conv_id").filter("place > dropped").select(
        (after + F.col("kept")).alias("depth"), with_head("product", "old", "new", after).alias("product"), "reference", "n_words",
        F.lit(1).cast("long").alias("members"), F.col("conv_id").alias("first_id"), (F.col("place") == F.col("n")).alias("last"),
    ).write.parquet(f"{folder}/own")
    own = spark.read.parquet(f"{folder}/own")
    ends = own.filter("last").select("depth", "product", F.col("first_id").alias("conv_id")).union(
        plan.filter("n <= dropped").select(F.col("kept").alias("depth"), F.coalesce("new", F.lit(NONE)).alias("product"), "conv_id")
    )
    root = plan.agg(F.count("*").alias("members"), F.min("conv_id").alias("first_id")).filter("members > 0").select(
        F.lit(0).cast("long").alias("depth"), F.lit(NONE).alias("product"), F.lit(b"").alias("reference"), F.lit(0).cast("long").alias("n_words"), "members", "first_id"
    )
    return in_heads.union(own.drop("last")).union(root), ends


def shared_beginnings(conversations: DataFrame, heads: DataFrame) -> DataFrame:
    """Build the tree of all beginnings of conversations.

    `conversations` has `conv_id`, `turn`, `role` and `text`; turns are ordered by number (none first), then
    role and text, and repeated rows are turns of their own. `heads` has `conv_id` (each once), `head_id` and
    `head_turns`: that conversation starts with the first `head_turns` turns of `head_id` (all it has, if fewer)
    in place of as many of its own. Conversations that it lacks stay as they are. A null role or text is
    empty, rows without a `conv_id` belong to no conversation, and other columns are ignored.

    Returns one row per distinct beginning, the empty one included: `conv_id` (the smallest that starts so),
    `depth` (its turns), `parent_conv_id`, `n_convs`, `n_children`, `n_leaves` and `saved_tokens` (words saved by
    storing each beginning's last turn once), both over its whole subtree, and `ends_sha256` of the sorted
    ids of conversations that end there.
    """
    spark = conversations.sparkSession
    folder = run_folder(spark, "prefix_forest")
    members, ends = _members(index_turns(conversations, folder), heads, folder)
    nodes = members.groupBy("depth", "product", "reference").agg(
        F.sum("members").alias("n_convs"), F.min("first_id").alias("conv_id"), F.max("n_words").alias("n_words")
    )
    parent = F.when(F.col("depth") > 0, without_last("product", "reference"))
    nodes.withColumn("parent", parent).drop("reference").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("product")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single")
    )
    zero, key = F.lit(0).cast("long"), ["depth", "product"]
    nodes.join(children, key, "left").withColumns({c: F.coalesce(c, zero) for c in ("n_children", "n_single")}).write.parquet(f"{folder}/counted")
    nodes = spark.read.parquet(f"{folder}/counted")
    # Below a node of one conversation there is only the rest of it: one leaf, and nothing to save.
    shared = nodes.filter("n_convs > 1 and depth > 0")
    leaves = F.col("n_single") + (F.col("n_children") == 0).cast("long")
    sums = _subtree_sums(shared.select(*key, "parent", leaves.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens")), folder)
    root = sums.filter("depth = 1").agg(F.coalesce(F.sum("n_leaves"), zero).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), zero).alias("saved_tokens")).first()
    parents = shared.select((F.col("depth") + 1).alias("depth"), F.col("product").alias("parent"), F.col("conv_id").alias("shared_id"))
    smallest = F.lit(nodes.agg(F.min("conv_id")).first()[0]).cast("long")
    top, second = F.col("depth") == 0, F.col("depth") == 1
    return (
        nodes.join(sums, key, "left").join(_ends_digest(ends), key, "left").join(parents, ["depth", "parent"], "left")
        .select(
            "conv_id", "depth", F.when(second, smallest).when(~top, F.coalesce("shared_id", "conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
            F.when(top, root["n_leaves"] + leaves).otherwise(F.coalesce("n_leaves", F.lit(1).cast("long"))).alias("n_leaves"),
            F.when(top, root["saved_tokens"]).otherwise(F.coalesce("saved_tokens", zero)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
