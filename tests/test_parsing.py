
from hybridrec.functions.ordering import round_half_up
from hybridrec.functions.parsing import MAX_ID_NUMBER, java_int, parse_text_id
from hybridrec.operators.ids import decode_ids, encode_ids


def test_java_int_accepts_only_plain_integers(spark):
    cases = [
        ("80", 80),
        ("+80", 80),
        ("-5", -5),
        ("00080", 80),
        ("0", 0),
        ("101", 101),
        ("-2147483648", -2147483648),
        ("2147483647", 2147483647),
        ("2147483648", None),
        ("99999999999", None),
        (" 70", None),
        ("80 ", None),
        ("7.5", None),
        ("1e2", None),
        ("", None),
        ("+", None),
        ("\\N", None),
        ("80\n", None),
        ("٨٠", 80),  # Arabic-Indic digits eight and zero
        ("８０", 80),  # full-width digits
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(java_int("v")).collect()]
    assert got == [e for _, e in cases]


def test_text_ids_validate_and_pack(spark):
    cases = [
        ("v102", "v", 102),
        ("u5", "u", 5),
        ("g12", "g", 12),
        ("v007", "v", 7),
        (f"v{MAX_ID_NUMBER}", "v", MAX_ID_NUMBER),
        (f"v{MAX_ID_NUMBER + 1}", None, None),
        ("v" + "0" * 30 + "1", "v", 1),
        ("x1", None, None),
        ("V12", None, None),
        (" v12", None, None),
        ("v-1", None, None),
        ("v", None, None),
        ("", None, None),
        ("v１", None, None),  # full-width digit is not an ASCII digit
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "q string")
    kind, number = parse_text_id("q")
    got = [(r[0], r[1]) for r in df.select(kind, number).collect()]
    assert got == [(k, n) for _, k, n in cases]


def test_packing_round_trips_and_never_collides(spark):
    ids = [f"{k}{n}" for k in "vug" for n in range(101)]
    df = spark.createDataFrame([(i,) for i in ids], "q string")
    enc = encode_ids(df, "q")
    keys = {r.q: r.key for r in enc.collect()}
    assert keys["v100"] == 300
    assert len(set(keys.values())) == len(ids)
    back = decode_ids(enc.select("q", "key"), "key").collect()
    assert all(r.q == r.text_id for r in back)


def test_examples_of_packed_keys(spark):
    df = spark.createDataFrame([("v102",), ("u5",), ("g12",)], "q string")
    assert [r.key for r in encode_ids(df, "q").collect()] == [306, 16, 38]


def test_round_half_up(spark):
    df = spark.createDataFrame([(-0.125,), (0.125,), (1.0,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x")).collect()]
    assert got == [-0.12, 0.13, 1.0, None]
