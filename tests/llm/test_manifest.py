"""The hash tree against one built with hashlib. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from starmart.llm.manifest import verify_rows


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(leaves: list[str], width: int) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[k : k + width])) for k in range(0, len(below), width)])
    return levels


def _beside(levels: list[list[str]], nth: int, width: int) -> list[tuple[str, str]]:
    found = []
    for level in levels[:-1]:
        first = nth // width * width
        found.append(("".join(level[first:nth]), "".join(level[nth + 1 : first + width])))
        nth //= width
    return found


def _expected(rows, width):
    """Result per row of (id, lang, text, received text), in any order."""
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    members = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0], bytes.fromhex(_leaf(*r[:3])))) for lang in langs}
    trees = {lang: _levels([_leaf(*r[:3]) for r in members[lang]], width) for lang in langs}
    top = _levels([trees[lang][-1][0] for lang in langs], width)
    found = []
    for number, lang in enumerate(langs):
        for nth, row in enumerate(members[lang]):
            beside = _beside(trees[lang], nth, width) + _beside(top, number, width)
            folded = _leaf(row[0], row[1], row[3])
            for before, after in beside:
                folded = _hash(before + folded + after)
            proof = _hash("".join(a + b for a, b in beside))
            root = top[-1][0]
            found.append((row[0], _leaf(*row[:3]), trees[lang][-1][0], root, proof, folded, folded == root))
    return sorted(found)


def _checked(spark, rows, width=8):
    df = spark.createDataFrame(rows, "id long, lang string, text string, received string")
    # A column with the name of an intermediate one must not disturb anything.
    df = df.withColumn("digest", F.lit(0)).withColumn("group", F.lit("x"))
    result = verify_rows(df, "id", "lang", ["id", "lang", "text"], received={"text": "received"}, width=width)
    return sorted(map(tuple, result.collect()))


def test_every_row_is_proved_up_to_the_root(spark):
    rows = [(k, "en", f"Text {k}", f"Text {k}" if k % 3 else f"text {k}") for k in range(70)]
    rows += [(k, "é", None if k == 103 else "", "x" if k == 104 else None if k == 103 else "") for k in range(100, 109)]
    rows += [(200, None, "alone", "alone"), (201, "de", "é" * 5000, "é" * 5000)]
    # Equal rows and equal ids are leaves of their own.
    rows += [(5, "en", "Text 5", "Text 5"), (5, "en", "other", "other")]
    got = _checked(spark, rows)
    assert got == _expected(rows, 8)
    assert sum(not r[-1] for r in got) == 25


def test_narrow_runs_and_many_groups(spark):
    rows = [(k, f"l{k % 7}", str(k), str(k)) for k in range(40)]
    assert _checked(spark, rows, width=2) == _expected(rows, 2)


def test_one_group_one_row_and_no_rows(spark):
    one = [(1, None, None, None)]
    assert _checked(spark, one) == _expected(one, 8)
    group = [(k, "en", "a", "a") for k in range(9)]
    assert _checked(spark, group) == _expected(group, 8)
    assert _checked(spark, []) == []
