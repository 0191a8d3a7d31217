"""Large JSON arrays, cut into many parts, against the reader that takes a file whole.  All records are made up."""

import json
import random

from touchline.sources.files import read_json_archive

KIND = "id long, name string, inner struct<a: array<struct<b: string>>>"


def test_parts_of_one_file_equal_the_whole(spark, tmp_path):
    r = random.Random(5)
    odd = ["}", "{", '"', "\\", "\\\\", '\\"', "},{", "]", "[", "é", "\n", "x" * 300, "", ",", "🙂"]
    for name, count, indent in (("a", 400, None), ("b", 150, 2), ("c", 0, None), ("d", 1, None)):
        records = [
            {"id": i, "name": "".join(r.choices(odd, k=r.randrange(6))), "inner": {"a": [{"b": r.choice(odd)} for _ in range(r.randrange(3))]}}
            for i in range(count)
        ]
        (tmp_path / f"{name}.json").write_text(json.dumps(records, indent=indent, ensure_ascii=False), encoding="utf-8")
    whole = read_json_archive(spark, str(tmp_path), KIND)
    settings = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        parts = read_json_archive(spark, str(tmp_path), KIND, split=True)
        assert spark.read.option("lineSep", "}").text(str(tmp_path)).rdd.getNumPartitions() > 10
        got = sorted(map(repr, parts.collect()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(got) == 551 and got == sorted(map(repr, whole.collect()))
