"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Two texts match if they share a sketch and pass alignment. Exact duplicates are collapsed first, and
texts that share a sketch are grouped into a bucket. Buckets are resolved in two steps:

1. Align every member with the bucket's pivot and cluster the matches by connected components. This
   resolves a group of near duplicates of any size in linear time. Across all its hot (oversized)
   buckets, a text is compared only with its few most frequent pivots; step 2 finds the rest.
2. If a bucket still contains several clusters, compare the members outside its dominant cluster
   with the members of other clusters.

Boilerplate shared by many documents creates hot buckets of otherwise unrelated texts, which would
force an all-pairs comparison in step 2. Hot buckets are therefore replaced using prefix filtering:
similar texts share a known minimum number of k-mers, so they must also share one of their rarest
few (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning",
2006), and boilerplate is not rare. Texts whose rarest three-word k-mers are still hot fall back to
two words, then to one. No match is lost, and large buckets remain only for texts in which rare
words make up barely a fifth or less.

Texts with a rare passage in common share a bucket for each of its k-mers, and profile size grows
with text length. Small buckets are therefore pruned before profiles are joined to their entries.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.cluster import spread, get_target_parallelism, collect_aggregates
from moodtape.functions.arrays import bind
from moodtape.llm.corpus import broadcast_if_small, text_digest, anti_join_docs
from moodtape.llm.order_minhash import OrderMinHash
from moodtape.llm.tally import with_shared_keys
from moodtape.operators.components import find_connected_components
from moodtape.operators.joins import salted_join
from moodtape.sources import scratch

# These settings only affect how a pair is found, never the result. In order: the size above which
# a bucket is hot, the target number of pairs per salt within a bucket, and the number of salts per
# task beyond which each salt gets more pairs instead, since every salt replicates the bucket's
# members outside the dominant group.
CROWDED_ABOVE = 32
PAIRS_PER_SALT = 20_000
SALTS_PER_TASK = 4
# Number of earlier buckets tracked per text to skip pairs already compared. Performance only.
MAX_TRACKED_BUCKETS = 32
# Number of pivots a text tries across its hot buckets before step 2. Performance only.
HOT_BUCKET_PIVOTS = 2

_MEMBER_COLUMNS = ("digest", "node", "profile", "pivots", "level", "open")


def _leading_bits(digest: Column) -> Column:
    """Return the first 64 bits of a digest as a long that preserves its sort order.

    This makes a cluster's root the pivot of all its buckets, so most edges point directly to it.
    """
    signed = F.conv(F.hex(F.substring(digest, 1, 8)), 16, -10).cast("long")
    return signed.bitwiseXOR(-(1 << 63))


def _with_shared_buckets(texts: DataFrame, buckets: str, label: Column) -> DataFrame:
    """Replace the key column named by `buckets` with `shared`, the buckets other texts share."""
    weight = F.size(buckets)
    if "profile" in texts.columns:
        weight += F.size("profile.parity") / 8
    return with_shared_keys(
        texts, "digest", F.col(buckets), label, weight, drop=[buckets]
    )


def _find_texts_with_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return the texts that have `shared` buckets, with each bucket labelled by its pivot."""
    texts = texts.select(
        "digest", _leading_bits(F.col("digest")).alias("node"), "buckets"
    )
    return _with_shared_buckets(texts, "buckets", F.col("node")).filter(
        F.size("shared") > 0
    )


def _enrich_by_digest(rows: DataFrame, *lookup_tables: DataFrame) -> DataFrame:
    """Join columns from larger lookup tables onto the materialized `rows` by digest."""
    digests = broadcast_if_small(rows.select("digest"))
    for table in lookup_tables:
        matched = table.join(digests, "digest", "left_semi").dropDuplicates(["digest"])
        rows = rows.join(matched.hint("merge"), "digest")
    return rows


def _is_hot_bucket(bucket: Column) -> Column:
    return bucket["size"] > CROWDED_ABOVE


def _select_hot_bucket_pivots(buckets: Column) -> Column:
    """Return the most frequent pivots across a text's hot buckets, excluding the text itself.

    Ties go to the smallest pivot. A near duplicate shares many buckets with the text, whereas a
    text with only one passage in common shares few.
    """

    def most_frequent(labels: Column) -> Column:
        def sort_key(label: Column) -> Column:
            n_others = F.size(F.array_remove(labels, label))
            return F.struct(n_others.alias("others"), label.alias("label"))

        ranking = F.sort_array(F.transform(F.array_distinct(labels), sort_key))
        return F.slice(ranking["label"], 1, HOT_BUCKET_PIVOTS)

    labels = F.array_remove(F.filter(buckets, _is_hot_bucket)["label"], F.col("node"))
    return bind(labels, most_frequent)


def _encode_level_keys(buckets: Column, level: int) -> Column:
    """Return bucket keys with the level (0 or the k-mer length) encoded in the low two bits."""
    return F.transform(buckets["key"], lambda key: F.shiftleft(key, 2) + level)


def _with_open_buckets(members: DataFrame, buckets: Column, level: int) -> DataFrame:
    """Append small `buckets` to `open` for step 2, and flag texts in hot buckets as `crowded`."""
    small_keys = _encode_level_keys(
        F.filter(buckets, lambda bucket: ~_is_hot_bucket(bucket)), level
    )
    updates = {
        "open": F.concat("open", small_keys),
        "crowded": F.exists("shared", _is_hot_bucket),
    }
    return members.withColumns(updates | {"level": F.lit(level)}).drop("shared")


def _is_last_level_key(key: Column) -> Column:
    return key.bitwiseAND(3) == F.col("level")


def _exclusion_group(key: Column) -> Column:
    """Return a text's group within a bucket. Texts in the same group are not compared.

    The group is the text's cluster, or 0 for all texts that continue to a later level.
    """
    return F.when(_is_last_level_key(key), F.col("class")).otherwise(0)


def _with_earlier_keys(buckets: Column) -> Column:
    """Pair each `bucket` with preceding keys of the same level, as `before`.

    A text's exclusion group is the same in all buckets of one level.
    """

    def build_entry(bucket: Column, index: Column) -> Column:
        indices = F.sequence(
            index - 1, F.greatest(index - MAX_TRACKED_BUCKETS, F.lit(-1))
        )
        keys = F.transform(indices, lambda i: F.get(buckets, i)["key"])
        earlier_keys = F.filter(
            keys, lambda key: key.bitwiseXOR(bucket["key"]).bitwiseAND(3) == 0
        )
        return F.struct(bucket.alias("bucket"), earlier_keys.alias("before"))

    return F.transform(buckets, build_entry)


class _NearDuplicateSearch:
    """State for one search. Texts are keyed by digest, and pivots by the shorter `node` id."""

    def __init__(
        self, docs: DataFrame, method: OrderMinHash, materialize: scratch.Materializer
    ) -> None:
        self._method, self._store = method, materialize
        docs = docs.select("doc_id", "text", text_digest().alias("digest"))
        by_digest = docs.withColumn("profile", method.profile("text")).groupBy("digest")
        deduplicated = by_digest.agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("n_rows"),
            F.first("profile").alias("profile"),
        )
        # Later steps only need the shared sketches and the profiles of the texts that have them.
        with scratch.temporary_tables(docs.sparkSession) as materialize_temp:
            deduplicated = materialize_temp(
                deduplicated.select("digest", "first_id", "n_rows", "profile.*")
            )
            self.texts = materialize(
                deduplicated.select("digest", "first_id", "n_rows")
            )
            candidates = materialize_temp(_find_texts_with_shared_buckets(deduplicated))
            profiles = deduplicated.select(
                "digest", F.struct("n_words", "parity").alias("profile")
            )
            self._candidates = materialize(
                _enrich_by_digest(candidates, profiles, docs.select("digest", "text"))
            )

    def _sharing_rare_kmers(self, hot_members: DataFrame, length: int) -> DataFrame:
        """Prefix filter: set `shared` to each text's rarest k-mers, where similar texts overlap."""
        n_words = F.col("profile.n_words")
        kmers = self._method.kmers("text", length)
        bucketed = with_shared_keys(
            hot_members, "digest", kmers, F.lit(0), n_words + length, ["text"]
        )
        prefix_len = F.size("shared") - self._method.least_overlap(n_words, length) + 1
        return bucketed.withColumn(
            "shared", F.slice("shared", 1, F.greatest(prefix_len, F.lit(0)))
        )

    def members(self) -> DataFrame:
        """Return texts that share a sketch, with their `pivots`, last `level` and `open` buckets."""
        unresolved = F.filter(
            "shared", lambda b: (b["size"] > 2) & (b["label"] != F.col("node"))
        )
        small_buckets = F.filter("shared", lambda bucket: ~_is_hot_bucket(bucket))
        pivots = F.concat(
            small_buckets["label"], _select_hot_bucket_pivots(F.col("shared"))
        )
        initial_cols = {"pivots": pivots, "open": F.array().cast("array<long>")}
        members = _with_open_buckets(
            self._candidates.withColumns(initial_cols), unresolved, 0
        )
        level_dfs = [members.filter("NOT crowded")]
        hot_members = members.filter("crowded")
        texts = hot_members.select("digest", "text")
        for length in self._method.sure_lengths:
            bucketed = self._sharing_rare_kmers(hot_members, length)
            members = self._store(_with_open_buckets(bucketed, F.col("shared"), length))
            level_dfs.append(members.filter("NOT crowded"))
            if (hot_members := members.filter("crowded")).isEmpty():
                break
            hot_members = _enrich_by_digest(hot_members, texts)
        else:
            level_dfs.append(
                self._with_last_buckets(self._sharing_rare_kmers(hot_members, 1))
            )
        return reduce(
            DataFrame.union, [df.select(*_MEMBER_COLUMNS) for df in level_dfs]
        )

    def _with_last_buckets(self, hot_members: DataFrame) -> DataFrame:
        """Add all last-level buckets to `open`. Hot ones get pivots to catch missed duplicates."""
        hot_members = self._store(
            hot_members.select(*_MEMBER_COLUMNS, F.col("shared.key").alias("keys"))
        )
        bucketed = _with_shared_buckets(hot_members, "keys", F.col("node"))
        pivots = F.concat("pivots", _select_hot_bucket_pivots(F.col("shared")))
        keys = F.concat("open", _encode_level_keys(F.col("shared"), 1))
        updates = {"pivots": pivots, "level": F.lit(1), "open": keys}
        return self._store(bucketed.withColumns(updates).select(*_MEMBER_COLUMNS))

    def _pairs_with_pivots(self, members: DataFrame) -> DataFrame:
        pivots = F.explode(F.array_remove(F.array_distinct("pivots"), F.col("node")))
        probes = members.select("digest", "profile", pivots).toDF("one", "own", "pivot")
        pivot_lookup = members.select("digest", "profile", "node").toDF(
            "other", "profile", "pivot"
        )
        is_candidate = self._method.may_be_similar(F.col("own"), F.col("profile"))
        sizes = self._store(probes.groupBy("pivot").count())
        pivot_lookup = pivot_lookup.hint("merge")
        pairs = salted_join(
            probes, pivot_lookup, "pivot", is_candidate, sizes=sizes, salt_by="one"
        )
        return self._store(pairs.select("one", "other"))

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Filter materialized candidate pairs to those that share a sketch and pass alignment.

        Both joins are salted because a text can appear on either side of very many pairs.
        """
        joined = pairs
        candidates = self._candidates.select("digest", "text", "shared.key")
        for side, other_side in (("one", "other"), ("other", "one")):
            sizes = self._store(pairs.groupBy(side).count())
            texts = candidates.toDF(side, f"{side}_text", f"{side}_buckets")
            texts = texts.join(
                broadcast_if_small(sizes.select(side)), side, "left_semi"
            ).hint("merge")
            joined = salted_join(joined, texts, side, sizes=sizes, salt_by=other_side)
        sketch_matches = joined.filter(F.arrays_overlap("one_buckets", "other_buckets"))
        verified = sketch_matches.filter(
            self._method.are_similar("one_text", "other_text")
        )
        return self._store(verified.select(pairs.columns))

    def _thinned(self, entries: DataFrame) -> DataFrame:
        """Prune each text's `buckets` to those that need comparisons, without losing any match.

        A small bucket keeps only texts with a candidate match in it: a text of similar length from
        a different exclusion group and cluster. Buckets of the same level that keep the same texts
        are deduplicated.
        """

        def has_candidate(text: Column) -> Column:
            return F.exists(
                "texts",
                lambda other: (text["party"] != other["party"])
                & (text["class"] != other["class"])
                & self._method.are_close_in_length(text, other),
            )

        is_hot = _is_hot_bucket(F.col("bucket"))
        texts = F.collect_list(F.struct("digest", "n_words", "party", "class")).alias(
            "texts"
        )
        small_buckets = entries.filter(~is_hot).groupBy("bucket").agg(texts)
        candidates = F.sort_array(F.filter("texts", has_candidate)["digest"]).alias(
            "rivals"
        )
        small_buckets = small_buckets.select(
            "bucket", F.col("bucket.key").bitwiseAND(3).alias("level"), candidates
        )
        small_buckets = small_buckets.groupBy("level", "rivals").agg(
            F.min("bucket").alias("bucket")
        )
        retained = entries.filter(is_hot).select("digest", "bucket")
        retained = retained.union(
            small_buckets.select(F.explode("rivals"), "bucket")
        ).groupBy("digest")
        return self._store(
            retained.agg(F.sort_array(F.collect_list("bucket")).alias("buckets"))
        )

    def contestants(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return one row per text and open `bucket` to compare in, with earlier keys as `before`."""
        pending = members.filter(F.size("open") > 0)
        pending = pending.select("digest", "profile.n_words", "level", "open")
        clustered = pending.join(components.toDF("digest", "root"), "digest", "left")
        root = F.coalesce("root", "digest")
        clustered = self._store(
            clustered.withColumns({"root": root, "class": _leading_bits(root)})
        )
        bucketed = _with_shared_buckets(
            clustered, "open", F.transform("open", _exclusion_group)
        )
        mixed_buckets = F.filter(
            "shared", lambda bucket: bucket["votes"] < bucket["size"]
        )
        entries = bucketed.withColumn("bucket", F.explode(mixed_buckets))
        group = _exclusion_group(F.col("bucket.key")).alias("party")
        entries = self._store(
            entries.select("digest", "n_words", "class", "bucket", group)
        )
        texts = _enrich_by_digest(
            self._thinned(entries),
            clustered.select("digest", "root", "level", "class"),
            self._candidates.select("digest", "profile"),
        )
        entries = texts.select("*", F.inline(_with_earlier_keys(F.col("buckets"))))
        return self._store(
            entries.select("digest", "profile", "root", "bucket", group, "before")
        )

    def meetings(self, entries: DataFrame) -> DataFrame:
        """Generate candidate pairs between a bucket's minority texts and texts of other groups.

        Minority texts are those outside the bucket's dominant exclusion group. Two minority texts
        are paired in one direction only. Pairs that share an earlier bucket are skipped because
        that bucket already covers them.
        """
        size = F.col("bucket.size")
        is_minority = F.col("party") != F.col("bucket.label")
        n_minority = (size - F.col("bucket.votes")).cast("double")
        n_pairs = collect_aggregates(entries, pairs=F.sum(n_minority))["pairs"] or 0
        pairs_per_salt = n_pairs / (
            SALTS_PER_TASK * get_target_parallelism(entries.sparkSession)
        )
        n_salts = F.least(
            F.ceil(size * n_minority / max(pairs_per_salt, PAIRS_PER_SALT)), size
        )
        entry = F.struct(
            "digest", "profile", "root", "party", "before", is_minority.alias("out")
        )
        members = entries.select(
            "bucket.key", F.pmod(F.xxhash64("digest"), n_salts), entry
        )
        exploded_salt = F.explode(F.sequence(F.lit(0), n_salts - 1))
        minority = entries.filter(is_minority).select(
            "bucket.key", exploded_salt, entry
        )
        left = F.col("one")
        right = F.col("other")
        join_keys = ["key", "salt"]
        members = members.toDF(*join_keys, "one")
        minority = minority.toDF(*join_keys, "other")
        pairs = spread(members, join_keys).join(
            spread(minority, join_keys).hint("merge"), join_keys
        )
        pairs = pairs.filter(
            (~left["out"] | (left["party"] > right["party"]))
            & (left["root"] != right["root"])
            & ~F.arrays_overlap(left["before"], right["before"])
            & self._method.may_be_similar(left["profile"], right["profile"])
        )
        sorted_pair = F.sort_array(
            F.array([F.struct(side["digest"], side["root"]) for side in (left, right)])
        )
        fields = [
            sorted_pair[index][name] for name in ("digest", "root") for index in (0, 1)
        ]
        return pairs.select(fields).toDF("one", "other", "root", "other_root")

    def _united(self, components: DataFrame, edges: DataFrame) -> DataFrame:
        """Merge the clusters connected by `edges`, running connected components on roots only."""
        merged = find_connected_components(edges, "root", "other_root")
        root_mapping = merged.toDF("root", "new_root")
        remapped = salted_join(
            components, root_mapping, "root", how="left", salt_by="node"
        )
        members = remapped.select("node", F.coalesce("new_root", "root").alias("root"))
        return members.unionByName(merged)

    def roots(self) -> DataFrame:
        """Return the cluster `root` of each `digest` that is connected to a smaller digest."""
        members = self.members()
        components = find_connected_components(
            self._verify(self._pairs_with_pivots(members)), "one", "other"
        )
        pairs = self._store(
            self.meetings(self.contestants(members, components)).distinct()
        )
        if not pairs.isEmpty() and not (edges := self._verify(pairs)).isEmpty():
            components = self._united(components, edges)
        return components.toDF("digest", "root")


def _find_multi_row_clusters(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the cluster size and first member for each distinct text in a multi-row cluster."""
    with scratch.temporary_tables(docs.sparkSession) as materialize:
        search = _NearDuplicateSearch(docs, method, materialize)
        texts = search.texts.select("digest", "first_id", "n_rows")
        clustered = texts.join(search.roots(), "digest", "left")
        clustered = materialize(
            clustered.withColumn("root", F.coalesce("root", "digest"))
        )
        sort_key = F.struct(F.isnull("first_id").alias("no_id"), "first_id", "digest")
        clusters = clustered.groupBy("root").agg(
            F.count("*").alias("n_texts"),
            F.sum("n_rows").alias("class_size"),
            F.min(sort_key).alias("head"),
        )
        clusters = materialize(clusters.filter("class_size > 1"))
        sizes = clusters.select("root", "n_texts")
        joined = salted_join(clustered, clusters, "root", sizes=sizes, salt_by="digest")
        return scratch.store(joined.select("digest", "n_rows", "class_size", "head"))


def find_duplicate_clusters(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster documents that are transitively connected by similar texts.

    Returns one row per input row: `doc_id`; `class_id`, the minimum id in its cluster;
    `class_size`, in rows; `is_first`, true for the member with that id; and the text's `digest`.

    Null, empty and blank texts form one cluster. Null ids sort last, so `class_id` is null only if
    no member has an id. If the minimum id is duplicated, the smallest digest breaks the tie; exact
    duplicates of that row are also marked `is_first`. An empty corpus returns no rows.

    Each text is processed whole and may need up to 50 times its size in memory. Aligning two texts
    takes O(length * edit distance) time.
    """
    clusters = _find_multi_row_clusters(docs, method)
    rows = docs.select("doc_id", text_digest().alias("digest"))
    sizes = clusters.select("digest", "n_rows")
    rows = salted_join(
        rows, clusters, "digest", how="left", sizes=sizes, salt_by="doc_id"
    )
    is_representative = F.expr("head.first_id <=> doc_id AND head.digest = digest")
    return rows.select(
        "doc_id",
        F.coalesce("head.first_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.isnull("head") | is_representative).alias("is_first"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep only the first row of each `find_duplicate_clusters` cluster, with columns unchanged."""
    return anti_join_docs(
        docs, find_duplicate_clusters(docs, method).filter("NOT is_first")
    )
