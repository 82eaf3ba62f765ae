"""Delivered dimension files: typed values, odd texts, preambles, and the earliest line of a key."""

import os

import pytest

from throttlescope.sources import dimensions


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


@pytest.fixture(params=[64, 128 << 20])
def block_size(spark, request):
    """Files are also read in many small blocks, as Spark does with large ones."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_odd_texts_survive(spark, scratch):
    path = write(scratch, "region.csv", '"NA","01","Örë ""x"", #1"\n"","007","two\nlines"\n"FR",," outer "\n,"2",""\n"","007","two\nlines"\n')
    loaded = dimensions.load_dimensions(spark, {"region_names": path}, f"{scratch}/tables")["region_names"]
    rows = [tuple(r) for r in loaded.collect()]
    assert sorted(rows, key=str) == sorted([("NA", "01", 'Örë "x", #1'), ("", "007", "two\nlines"), ("FR", None, " outer "), (None, "2", ""), ("", "007", "two\nlines")], key=str)


def test_preambles_are_skipped(spark, scratch, block_size):
    blocks = "Copyright of somebody\nbegin,end,location\n" + "".join(f"{i},{i + 9},{i % 7}\n" for i in range(0, 3000, 10))
    places = 'A notice\n\n1,"FR","A8","Évry\nsur Seine","091",48.6,2.45,,\n2,"NA",,,,-22,17,12,"06"\n'
    loaded = dimensions.load_dimensions(spark, {"city_blocks": write(scratch, "blocks.csv", blocks), "city_locations": write(scratch, "places.csv", places)}, f"{scratch}/tables")
    assert sorted(map(tuple, loaded["city_blocks"].collect())) == [(i, i + 9, i % 7) for i in range(0, 3000, 10)]
    assert [tuple(map(str, r)) for r in loaded["city_locations"].orderBy("loc_id").collect()] == [
        ("1", "FR", "A8", "Évry\nsur Seine", "091", "48.6000", "2.4500", "None", "None"), ("2", "NA", "None", "None", "None", "-22.0000", "17.0000", "12", "06")]


def test_earliest_line_of_a_key_counts(spark, scratch, block_size):
    names = [(i % 40, f'Net "{i}", Inc #{i} ') for i in range(400)]
    names[3] = (3, "")
    path = write(scratch, "names.csv", "".join(f"{i},{name}\n" for i, name in names))
    asn = write(scratch, "asn.csv", "7,100\n8,100\n0,0\n8,101\n")
    loaded = dimensions.load_dimensions(spark, {"isp_names": path, "isp_asn": asn}, f"{scratch}/tables")
    assert {r.isp_id: r.isp_name for r in loaded["isp_names"].collect()} == {i: name or None for i, name in names[:40]}
    assert {(r.as_number, r.isp_id) for r in loaded["isp_asn"].collect()} == {(100, 7), (0, 0), (101, 8)}


def test_a_value_that_does_not_fit_stops_the_load(spark, scratch):
    good, bad = write(scratch, "good.csv", "1,2\n"), write(scratch, "bad.csv", "1,two\n")
    dimensions.load_dimensions(spark, {"isp_asn": good}, f"{scratch}/tables")
    with pytest.raises(Exception, match="as_number can't hold two"):
        dimensions.load_dimensions(spark, {"isp_asn": bad}, f"{scratch}/tables")
    assert dimensions.writers.current_snapshot(spark, f"{scratch}/tables/isp_asn").count() == 1
