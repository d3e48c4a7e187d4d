"""Sharded corpus storage, with resharding that minimises data movement.

Documents are hashed into blocks by text, so identical texts are co-located. Each block belongs to one
file, and each file to one shard. A manifest lists at most ``MAX_BLOCKS`` blocks, which bounds everything
this module collects or broadcasts. Resharding solves a minimum-cost flow from the old shard sizes to
the new capacities, rounds it to whole blocks and rewrites only the files that lose a block. It
publishes a new manifest and deletes nothing, so earlier versions stay readable.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokentide import filesystem
from tokentide.functions.sql import named_columns
from tokentide.llm.arrays.ragged import Ragged, lengths_to_offsets
from tokentide.llm.documents import DOC_KEY_COLUMNS, nest_rows_with_keys
from tokentide.llm.min_cost_flow import solve_min_cost_flow
from tokentide.runtime import SHUFFLE_CLEANUP_SETTINGS, tuned

MAX_BLOCKS = 1 << 20

# Minimum blocks and files per shard, regardless of size, so that resharding leaves most files untouched.
_BLOCKS_PER_SHARD = 1024
_FILES_PER_SHARD = 8
_BLOCK_BYTES = 4 << 20
_FILE_BYTES = 512 << 20


@dataclass(frozen=True)
class ShardedCorpus:
    """One version of the corpus under ``root``. A document's size is its text length in UTF-8 bytes plus one."""

    spark: SparkSession
    root: str
    version: int

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "ShardedCorpus":
        """Return the latest version under ``root``."""
        versions = filesystem.list_child_names(spark, f"{root}/manifests")
        if not versions:
            raise FileNotFoundError(f"No sharded corpus at {root}")
        return cls(spark, root, max(map(int, versions)))

    def manifest(self) -> DataFrame:
        """Read the manifest: each block's ``shard``, ``file`` relative to the root, ``rows`` and ``bytes``."""
        return self.spark.read.parquet(f"{self.root}/manifests/{self.version}")

    def read(self, shard: int | None = None) -> DataFrame:
        """Read all documents or one shard, adding ``shard`` and ``slot``, a contiguous zero-based index per shard."""
        blocks = (
            self.manifest()
            if shard is None
            else self.manifest().filter(F.col("shard") == shard)
        )
        first_slot = "sum(rows) OVER (PARTITION BY shard ORDER BY file, block) - rows"
        block_offsets = F.broadcast(
            blocks.select("block", "shard", *named_columns(first_slot=first_slot))
        )
        output_row = (
            F.col("row")
            .withField("shard", F.col("shard"))
            .withField("slot", F.expr("first_slot + position"))
        )
        return (
            self._files_of(blocks)
            .join(block_offsets, "block")
            .select(output_row.alias("row"))
            .select("row.*")
        )

    def equal_capacities(self, shards: int) -> list[int]:
        """Return capacities that split the corpus evenly across ``shards`` shards."""
        (total_bytes,) = self.manifest().selectExpr("coalesce(sum(bytes), 0)").first()
        return [(total_bytes + shard) // shards for shard in range(shards)]

    def reshard(
        self, capacities: Sequence[int], costs: np.ndarray | None = None
    ) -> "ShardedCorpus":
        """Publish the next version with the given shard capacities in bytes, to within one block.

        ``costs[old, new]`` is the transfer cost per byte. It defaults to 1 between shards and 0 within a shard.
        """
        blocks = (
            self.manifest()
            .toArrow()
            .sort_by([("file", "ascending"), ("block", "ascending")])
        )
        old_shards = blocks["shard"].to_numpy()
        new_shards = plan_transfers(
            old_shards,
            blocks["bytes"].to_numpy(),
            np.array(capacities, np.int64),
            costs,
        )
        file_ids = (
            blocks["file"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        needs_rewrite = np.isin(file_ids, file_ids[new_shards != old_shards])

        next_corpus = replace(self, version=self.version + 1)
        manifest = self.spark.createDataFrame(blocks.filter(~needs_rewrite))
        if needs_rewrite.any():
            moves = pa.table(
                {
                    "block": blocks["block"],
                    "file": blocks["file"],
                    "shard": new_shards,
                    "part": file_ids,
                }
            )
            moves = self.spark.createDataFrame(moves.filter(needs_rewrite))
            rewritten = next_corpus._write_files(
                self._files_of(moves).join(F.broadcast(moves.drop("file")), "block")
            )
            manifest = manifest.unionByName(rewritten)
        return next_corpus._publish(manifest)

    def _files_of(self, blocks: DataFrame) -> DataFrame:
        files = [
            "schema",
            *(row.file for row in blocks.select("file").distinct().collect()),
        ]
        return self.spark.read.parquet(*(f"{self.root}/{file}" for file in files))

    def _write_files(self, df: DataFrame) -> DataFrame:
        """Write one file per ``shard`` and ``part`` to a new directory and return the manifest entries.

        Slots and transfers are ordered by file name, so the version precedes the name's random suffix.
        """
        folder = f"data-{self.version:06d}-{uuid4().hex}"
        with tuned(self.spark, SHUFFLE_CLEANUP_SETTINGS):
            df.write.partitionBy("shard", "part").parquet(
                f"{self.root}/{folder}", compression="zstd"
            )
        return (
            self.spark.read.schema(df.schema)
            .parquet(f"{self.root}/{folder}")
            .groupBy(
                "block",
                "shard",
                *named_columns(
                    file=f"concat('{folder}/shard=', shard, '/part=', part)"
                ),
            )
            .agg(*named_columns(rows="count(*)", bytes="sum(size)"))
        )

    def _publish(self, manifest: DataFrame) -> "ShardedCorpus":
        """Commit the manifest with a single rename, so a failed job leaves the previous version current."""
        staging_dir = f"{self.root}/draft-{uuid4().hex}"
        manifest.write.parquet(f"{staging_dir}/{self.version}")
        if self.version:
            filesystem.move_folder(
                self.spark,
                f"{staging_dir}/{self.version}",
                f"{self.root}/manifests/{self.version}",
            )
        else:
            filesystem.move_folder(self.spark, staging_dir, f"{self.root}/manifests")
        return self


def write_shards(docs: DataFrame, root: str, shards: int) -> ShardedCorpus:
    """Write all rows and columns as the first corpus version under a new ``root``.

    Hash partitioning only roughly balances the shards. Duplicate texts share a block unless their total
    size exceeds a file or half a shard, in which case they are salted by id. A null text has size one,
    null and duplicate ids are stored like any others, and empty input produces an empty corpus.
    """
    keyed_docs = nest_rows_with_keys(docs).select(
        "*", *named_columns(size="coalesce(octet_length(row.text), 0) + 1L")
    )
    (total_bytes,) = keyed_docs.selectExpr("coalesce(sum(size), 0)").first()
    n_blocks = min(
        max(shards * _BLOCKS_PER_SHARD, total_bytes // _BLOCK_BYTES), MAX_BLOCKS
    )
    block_bytes = max(total_bytes // n_blocks, _BLOCK_BYTES)
    n_files = shards * max(
        n_blocks // shards // max(_FILE_BYTES // block_bytes, 1), _FILES_PER_SHARD
    )

    max_group_bytes = max(
        min(_FILE_BYTES, total_bytes // (2 * shards)), total_bytes // MAX_BLOCKS
    )
    skewed_keys = (
        keyed_docs.groupBy("text_key")
        .agg(*named_columns(is_spread=f"sum(size) > {max_group_bytes}"))
        .filter("is_spread")
    )
    partitioned = (
        keyed_docs.join(F.broadcast(skewed_keys), "text_key", "left")
        .select(
            "*",
            *named_columns(
                block=f"int(pmod(xxhash64(text_key, IF(is_spread, doc_no, 0)), {n_blocks}))"
            ),
        )
        .select(
            "*", *named_columns(shard=f"block % {shards}", part=f"block % {n_files}")
        )
        .repartitionById(n_files, "part")
    )
    position = f"row_number() OVER (PARTITION BY shard, part, block ORDER BY {', '.join(DOC_KEY_COLUMNS)}) - 1"
    partitioned = partitioned.select(
        "row", "size", "block", *named_columns(position=position), "shard", "part"
    )

    corpus = ShardedCorpus(docs.sparkSession, root, version=0)
    partitioned.drop("shard", "part").limit(0).write.parquet(f"{root}/schema")
    return corpus._publish(corpus._write_files(partitioned))


def plan_transfers(
    shards: np.ndarray,
    sizes: np.ndarray,
    capacities: np.ndarray,
    costs: np.ndarray | None = None,
) -> np.ndarray:
    """Return the new shard of each block, given the blocks' current shards and sizes in file order."""
    supplies = np.zeros(shards.max(initial=-1) + 1, np.int64)
    np.add.at(supplies, shards, sizes)
    if costs is None:
        costs = 1 - np.eye(len(supplies), len(capacities), dtype=np.int64)
    flow = solve_min_cost_flow(supplies, capacities, costs[: len(supplies)])

    new_shards = shards.copy()
    shortfall = np.zeros(len(capacities), np.int64)
    blocks_by_shard = Ragged(
        np.argsort(shards, kind="stable"), lengths_to_offsets(np.bincount(shards))
    )
    for blocks, outflow in zip(blocks_by_shard, flow):
        targets = np.flatnonzero(outflow)
        # Carry each target shard's rounding error over to the next source shard that sends data to it.
        assignments, shortfall[targets] = _assign_blocks_to_quotas(
            sizes[blocks], outflow[targets] + shortfall[targets]
        )
        new_shards[blocks] = targets[assignments]
    return new_shards


def _assign_blocks_to_quotas(
    sizes: np.ndarray, quotas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quota index assigned to each block and the remaining capacity of each quota.

    Oversized blocks are assigned first, while they still fit. The rest fill the quotas in file order,
    so that few files are split across shards.
    """
    assignments = np.zeros(len(sizes), np.int64)
    remaining = quotas.copy()
    is_oversized = sizes * len(sizes) > 4 * sizes.sum()
    for block in np.argsort(-sizes * is_oversized, kind="stable"):
        fits = remaining >= sizes[block]
        assignments[block] = (
            fits.argmax()
            if fits.any() and not is_oversized[block]
            else remaining.argmax()
        )
        remaining[assignments[block]] -= sizes[block]
    return assignments, remaining
