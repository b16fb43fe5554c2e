"""Multi-pattern text search for large keyword sets.

Testing each text against each asset would require a cross join. An Aho-Corasick automaton finds
all occurrences of all keywords in one scan of a text, so only matches are passed downstream.
"""

import string
from collections import defaultdict
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructField, StructType

from moodtape.cluster import register_module_by_value, collect_aggregates
from moodtape.operators.joins import get_broadcast_threshold, salted_join
from moodtape.sources import scratch

register_module_by_value(__name__)

# Approximate per-task memory limits. These affect only the query plan, never the result.
AUTOMATON_BYTES = 256 << 20
TEXT_BYTES = 64 << 20

_BYTES_PER_CHARACTER = 48
_BYTES_PER_KEYWORD = 400
_WORD_CHARACTERS = frozenset(string.ascii_lowercase + string.digits)
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "asset": pa.string(),
            "keywords": pa.list_(pa.string()),
            "whole_word": pa.bool_(),
        }
    )
)


def _compile_automaton(keywords: pa.Table) -> tuple[ahocorasick.Automaton, dict]:
    """Build the `_Automaton` fields as plain values that deserialize without this package."""
    keyword_index = defaultdict(dict)
    trie = ahocorasick.Automaton()
    for row in keywords.to_pylist():
        keyword_index[row["keyword"]].setdefault(row["scope"], []).append(row["asset"])
    match_all_assets = keyword_index.pop("", {})
    for keyword, assets_by_scope in keyword_index.items():
        trie.add_word(keyword, (keyword, assets_by_scope))
    trie.make_automaton()
    return trie, match_all_assets


class _Automaton(NamedTuple):
    """Keyword matcher that maps each keyword to its assets by scope.

    The empty keyword matches every text and is stored separately in `in_every_text`.
    """

    trie: ahocorasick.Automaton
    in_every_text: dict

    def _search_text(self, scope: str, text: str) -> list[tuple]:
        matches = {"": self.in_every_text}
        whole_words = set()
        for end, (keyword, assets_by_scope) in (
            self.trie.iter(text) if self.trie else ()
        ):
            matches[keyword], start = assets_by_scope, end + 1 - len(keyword)
            if _WORD_CHARACTERS.isdisjoint(
                text[start - 1 : start] + text[end + 1 : end + 2]
            ):
                whole_words.add(keyword)
        keywords_by_asset = defaultdict(list)
        for keyword, assets_by_scope in matches.items():
            for asset in assets_by_scope.get(scope, ()):
                keywords_by_asset[asset].append(keyword)
        return [
            (asset, keywords, not whole_words.isdisjoint(keywords))
            for asset, keywords in keywords_by_asset.items()
        ]

    def search(self, scopes: pa.Array, texts: pa.Array) -> pa.Array:
        """Return the assets that each text mentions, restricted to the text's scope."""
        return pa.array(
            map(self._search_text, scopes.to_pylist(), texts.to_pylist()), _MATCHES_TYPE
        )


def _automaton_bytes() -> Column:
    length = F.octet_length(F.concat("keyword", "asset"))
    return F.sum(length.cast("long") * _BYTES_PER_CHARACTER + _BYTES_PER_KEYWORD)


class KeywordSearch:
    """Reusable search index over distinct (`scope`, `keyword`, `asset`) rows.

    If the automaton fits the per-task limit, it is broadcast and texts are not shuffled. Otherwise,
    each scope's assets are partitioned into blocks and its texts are replicated to every block.
    """

    def __init__(self, keywords: DataFrame) -> None:
        spark = keywords.sparkSession
        self._keywords = keywords
        self._shared = None
        size = collect_aggregates(keywords, size=_automaton_bytes())["size"] or 0
        if size <= AUTOMATON_BYTES and get_broadcast_threshold(spark) > 0:
            self._shared = spark.sparkContext.broadcast(
                _compile_automaton(keywords.toArrow())
            )

    def find(self, texts: DataFrame, scope: Column) -> DataFrame:
        """Return each row once per in-scope `asset` with a keyword in the row's `lowered` text.

        Adds the matched `keywords`, and `whole_word`, which is true if any of them occurs with no
        adjacent letter or digit. Matches may overlap or be nested.
        """
        scoped = texts.withColumn("scope", scope)
        matched = self._in_place(scoped) if self._shared else self._in_blocks(scoped)
        return matched.select(*texts.columns, F.inline("found"))

    def _in_place(self, texts: DataFrame) -> DataFrame:
        broadcast_automaton = self._shared

        @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
        def search(scopes: pa.Array, lowered: pa.Array) -> pa.Array:
            return _Automaton(*broadcast_automaton.value).search(scopes, lowered)

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in an inferred filter.
        return texts.withColumn(
            "found", search.asNondeterministic()("scope", "lowered")
        )

    def _in_blocks(self, texts: DataFrame) -> DataFrame:
        block_counts = self._keywords.groupBy("scope").agg(
            F.ceil(_automaton_bytes() / AUTOMATON_BYTES)
        )
        size = F.sum(F.octet_length(F.struct("*").cast("string")))
        part_counts = texts.groupBy("scope").agg(
            F.ceil(size / TEXT_BYTES), F.count("*")
        )
        layout = scratch.store(
            block_counts.join(part_counts, "scope").toDF(
                "scope", "_blocks", "_parts", "_n"
            )
        )

        def bucket_and_replicate(
            df: DataFrame, hash_expr: Column, bucket_col: str, replica_col: str
        ) -> DataFrame:
            sizes = layout.select("scope", "_n") if df is texts else None
            with_layout = salted_join(df, layout, "scope", sizes=sizes)
            replica_id = F.explode(
                F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)
            ).alias(replica_col)
            return with_layout.select(
                *df.columns,
                F.pmod(hash_expr, F.col(f"{bucket_col}s")).alias(bucket_col),
                replica_id,
            )

        schema = StructType(
            [*texts.schema, StructField("found", from_arrow_type(_MATCHES_TYPE))]
        )
        arrow_schema = to_arrow_schema(schema)

        def search(rows: pa.Table, keywords: pa.Table) -> pa.Table:
            matches = _Automaton(*_compile_automaton(keywords)).search(
                rows["scope"], rows["lowered"]
            )
            return (
                rows.append_column("found", matches)
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        group_keys = ["scope", "_block", "_part"]
        text_groups = bucket_and_replicate(
            texts, F.xxhash64(*texts.columns), "_part", "_block"
        ).groupBy(group_keys)
        keyword_groups = bucket_and_replicate(
            self._keywords, F.xxhash64("asset"), "_block", "_part"
        ).groupBy(group_keys)
        return text_groups.cogroup(keyword_groups).applyInArrow(search, schema)
