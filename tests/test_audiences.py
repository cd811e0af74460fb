"""Id bitmaps and sketches: golden counts, several buckets, negative ids, decode round trip."""

import random
import struct

from pyspark.sql import functions as F

from tracklens.operators import audiences as aud


def _audiences(spark, members):
    rows = [(name, i) for name, ids in members.items() for i in ids]
    return spark.createDataFrame(rows, "audience string, user_id long")


def test_bitmap_set_algebra_golden(spark):
    df = _audiences(spark, {"a": [0, 4, 9, 29], "b": [0, 2, 4]})
    bm = aud.build_bitmaps(df, ["audience"], "user_id")
    counts = dict(tuple(r) for r in aud.count_members(bm, ["audience"]).collect())
    assert counts == {"a": 4, "b": 3}
    assert aud.count_members(aud.union_bitmaps(bm)).first()[0] == 5
    inter = aud.intersect_bitmaps(bm, "audience", 2)
    assert aud.count_members(inter).first()[0] == 2


def test_ids_across_buckets_round_trip(spark):
    ids = [1, 2, 32768, 32769, 65536, 65537, 1009 * 977, 10**12, 0, -1, -32767, -32768, -32769, -10**9]
    df = _audiences(spark, {"a": ids, "b": ids[::2]})
    bm = aud.build_bitmaps(df, ["audience"], "user_id")
    decoded = sorted(r[0] for r in aud.explode_members(bm.where("audience = 'a'")).collect())
    assert decoded == sorted(ids)
    assert aud.count_members(aud.union_bitmaps(bm)).first()[0] == len(ids)
    inter = aud.intersect_bitmaps(bm, "audience", 2)
    assert aud.count_members(inter).first()[0] == len(ids[::2])


def test_intersection_ignores_buckets_missing_from_an_input(spark):
    # bucket 2 holds ids only of audience a; AND must not count them
    df = _audiences(spark, {"a": [1, 40000], "b": [1]})
    bm = aud.build_bitmaps(df, ["audience"], "user_id")
    assert aud.count_members(aud.intersect_bitmaps(bm, "audience", 2)).first()[0] == 1


def test_empty_audience_keeps_a_row(spark):
    df = spark.createDataFrame([("x", None), ("y", 5)], "audience string, user_id long")
    bm = aud.build_bitmaps(df, ["audience"], "user_id", keep_empty=True)
    assert dict(tuple(r) for r in aud.count_members(bm, ["audience"]).collect()) == {"x": 0, "y": 1}


def test_sketch_merge_is_order_free_and_close(spark):
    # true counts 5 and 6, merged 8
    rows = [("d1", f"u{i}") for i in range(5)] + [("d2", f"u{i}") for i in range(2, 8)]
    df = spark.createDataFrame(rows, "day string, device string")
    sk = aud.daily_sketches(df, ["day"], "device")
    est = dict(tuple(r) for r in sk.select("day", F.hll_sketch_estimate("sketch")).collect())
    assert est == {"d1": 5, "d2": 6}
    merged = aud.merge_sketches(sk).select(F.hll_sketch_estimate("sketch")).first()[0]
    reversed_merge = aud.merge_sketches(sk.orderBy(F.desc("day")).coalesce(1)).select(
        F.hll_sketch_estimate("sketch")).first()[0]
    assert merged == reversed_merge == 8


def test_audience_jobs_match_reference(spark, small, same_as_sql):
    from tracklens.plans import audience_jobs as j

    for name in ["bitmap_audience_counts", "bitmap_xor_audiences", "bitmap_complement_audience",
                 "bitmap_membership_flags", "bitmap_region_rollup", "bitmap_id_range_count"]:
        same_as_sql(getattr(j, name)(spark, small), getattr(j, name.upper() + "_SQL"), small)


def test_daily_sketches_within_tolerance(spark, medium):
    from tests.oracle import duck_rows
    from tracklens.plans import audience_jobs as j

    exact = dict(duck_rows(j.EXACT_DAILY_DEVICES_SQL, medium))
    est = {r[0].isoformat(): r[1] for r in j.hll_daily_distinct(spark, medium).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.03 * exact[d] + 2 for d in exact)


def test_range_count_over_whole_and_cut_buckets(spark, tmp_path):
    from tracklens.plans.audience_jobs import bitmap_id_range_count
    from tracklens.sources.tables import SCHEMAS

    ids = [1, 2, 32_768, 32_769, 40_000, 65_536, 65_537, 98_304, 98_305, 130_000]
    rows = [(i, "d", u, "addCart", i, None, None, None, None, None, None) for i, u in enumerate(ids + ids)]
    spark.createDataFrame(rows, SCHEMAS["app_log"]).write.parquet(str(tmp_path / "app_log.parquet"))
    for lo, hi in ((2, 98_304), (1, 65_536), (40_000, 40_000), (32_770, 39_999)):
        got = bitmap_id_range_count(spark, str(tmp_path), lo=lo, hi=hi).first()
        assert tuple(got) == (lo, hi, sum(lo <= u <= hi for u in ids))


def test_set_operations_on_sparse_and_dense_buckets_equal_plain_sets(spark):
    rng = random.Random(5)
    dense = set(range(70_000, 76_000)) | {rng.randrange(131_072, 196_608) for _ in range(30_000)}
    sparse = {rng.randrange(-10**12, 10**12) for _ in range(2_000)} | {0, 70_001, 131_072, 2**62, -2**63, 2**63 - 1}
    edge = set(range(4_095)) | set(range(65_536, 65_536 + 4_096)) | {rng.randrange(131_072, 196_608) for _ in range(30_000)}
    sets = {"dense": dense, "sparse": sparse, "edge": edge}
    bm = aud.build_bitmaps(_audiences(spark, sets), ["audience"], "user_id")
    members = lambda df: sorted(r[0] for r in aud.explode_members(df).collect())
    assert dict(tuple(r) for r in aud.count_members(bm, ["audience"]).collect()) == {k: len(v) for k, v in sets.items()}
    for a, b in (("dense", "sparse"), ("edge", "dense"), ("sparse", "edge")):
        pairs = aud.audience_pairs(bm, "audience", a, b)
        both = lambda fold: members(pairs.select("bucket", fold(F.array("a", "b")).alias("bitmap")))
        assert both(aud.any_of) == sorted(sets[a] | sets[b])
        assert both(aud.all_of) == sorted(sets[a] & sets[b])
        assert both(aud.odd_of) == sorted(sets[a] ^ sets[b])
        assert both(aud.first_without_others) == sorted(sets[a] - sets[b])
    assert members(aud.union_bitmaps(bm)) == sorted(dense | sparse | edge)
    assert members(aud.intersect_bitmaps(bm, "audience", 3)) == sorted(dense & sparse & edge)


def test_bitmaps_take_little_space(spark):
    size = lambda ids: aud.build_bitmaps(ids, [], "id").agg(F.sum(F.octet_length("bitmap"))).first()[0]
    assert size(spark.range(1_000).select((F.col("id") * 1_000_003).alias("id"))) == 2_000
    assert size(spark.range(655_360)) == 10 * 8_192


def _read_roaring(data):
    """Ids of a 64-bit roaring bitmap, parsed step by step from the format's description."""
    ids, at = [], 8
    for _ in range(struct.unpack_from("<Q", data)[0]):
        upper, cookie, chunks = struct.unpack_from("<III", data, at)
        assert cookie == 12346
        start = at + 4
        for k in range(chunks):
            high, size = struct.unpack_from("<HH", data, start + 8 + 4 * k)
            content = start + struct.unpack_from("<I", data, start + 8 + 4 * chunks + 4 * k)[0]
            if size < 4096:
                lows, at = struct.unpack_from(f"<{size + 1}H", data, content), content + 2 * (size + 1)
            else:
                words, at = struct.unpack_from("<1024Q", data, content), content + 8192
                lows = [64 * w + b for w, word in enumerate(words) for b in range(64) if word >> b & 1]
                assert len(lows) == size + 1
            ids += [(upper << 32) + (high << 16) + low for low in lows]
    assert at == len(data)
    return ids


def test_portable_bitmaps_hold_all_ids_in_unsigned_order(spark):
    sets = {"few": {1, 70_000, 2**40, -1, -2**63}, "many": set(range(65_536, 65_536 + 4_096)) | set(range(200_000, 210_000)) | {2**33}}
    rows = aud.portable_bitmaps(aud.build_bitmaps(_audiences(spark, sets), ["audience"], "user_id"), ["audience"]).collect()
    assert {r.audience: (r.users, _read_roaring(bytes(r.bitmap))) for r in rows} == {k: (len(v), sorted(i % 2**64 for i in v)) for k, v in sets.items()}


def test_tag_bitmaps_match_the_log(spark, small):
    from tests.oracle import duck_rows
    from tracklens.plans.audience_jobs import TAG_USERS_SQL, user_tag_bitmaps

    rows = user_tag_bitmaps(spark, small).collect()
    got = sorted((r.tag, r.value, u) for r in rows for u in _read_roaring(bytes(r.bitmap)))
    assert got == sorted(duck_rows(TAG_USERS_SQL, small))
    assert all(r.users == len(_read_roaring(bytes(r.bitmap))) for r in rows)
