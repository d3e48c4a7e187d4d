"""Bloom filtering of candidate duplicates, so that most rows can skip the shuffle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tokentide.functions.sql import named_columns
from tokentide.runtime import stored

# Maximum size of the filter's bitmap in 64-bit words, regardless of the number of keys.
_MOST_WORDS = 1 << 20


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over row keys, with possible false positives but no false negatives.

    It only selects which rows are shuffled for exact key comparison, so a saturated filter is slower but
    never changes the result. Input rows are read more than once and must be materialised or cached.
    """

    keys: Sequence[str]
    words: DataFrame

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add the ``sieve_bit`` membership flag, so that ``caught`` and ``passed`` only need to filter on it.

        Unflagged rows added by a later union are treated as non-matches.
        """
        hashed_df = rows.select(
            "*", *named_columns(**_bit_position(_key_hash(self.keys)))
        )
        return hashed_df.join(
            self.words.hint("broadcast"), "word_no", "left"
        ).selectExpr(
            "* EXCEPT (word_no, bit_no, word)",
            "getbit(coalesce(word, 0L), bit_no) AS sieve_bit",
        )

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._with_bit(rows, 1)

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._with_bit(rows, 0)

    def settle(
        self,
        rows: DataFrame,
        resolve_matches: Callable[[DataFrame], DataFrame],
        gather_by: str,
    ) -> DataFrame:
        """Apply ``resolve_matches`` to matching rows, rebalance them by ``gather_by`` and union with the rest."""
        return self.passed(rows).unionByName(
            resolve_matches(self.caught(rows)).hint("rebalance", gather_by)
        )

    def _with_bit(self, rows: DataFrame, bit: int) -> DataFrame:
        flagged_df = rows if "sieve_bit" in rows.columns else self.marked(rows)
        return flagged_df.filter(f"coalesce(sieve_bit, 0) = {bit}").drop("sieve_bit")


def build_duplicate_key_filter(
    rows: DataFrame, keys: Sequence[str], others: DataFrame | None = None
) -> KeyBloomFilter:
    """Build a Bloom filter of the keys in ``rows`` that are duplicated or also occur in ``others``. Nulls compare equal.

    Only key hashes are shuffled, once per distinct hash per task. Key types must match in both DataFrames.
    """
    hashes = rows.select(*named_columns(key_hash=_key_hash(keys), is_own="true"))
    if others is not None:
        hashes = hashes.union(
            others.select(*named_columns(key_hash=_key_hash(keys), is_own="false"))
        )
    duplicate_hashes = (
        hashes.groupBy("key_hash")
        .agg(*named_columns(is_repeated="count(*) > 1 AND any(is_own)"))
        .filter("is_repeated")
    )
    bit_positions = duplicate_hashes.select(*named_columns(**_bit_position("key_hash")))
    return KeyBloomFilter(
        keys,
        stored(
            bit_positions.groupBy("word_no").agg(
                *named_columns(word="bit_or(shiftleft(1L, bit_no))")
            )
        ),
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _bit_position(key_hash: str) -> dict[str, str]:
    return {
        "word_no": f"pmod(shiftright({key_hash}, 6), {_MOST_WORDS})",
        "bit_no": f"int({key_hash} & 63)",
    }
