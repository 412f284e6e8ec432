"""JDBC options: credentials come from the caller, range splits cover every row."""

import pytest

from gleaner.sources.jdbc import MODES, connection_properties, partition_options, read_options


def test_credentials_are_passed_through():
    # made-up credentials for the test
    props = connection_properties(user="reader", password="not-a-real-secret",
                                  driver="org.example.Driver", extra={"ssl": "true"})
    assert props == {"ssl": "true", "user": "reader", "password": "not-a-real-secret",
                     "driver": "org.example.Driver"}
    assert connection_properties() == {}


def test_partition_options():
    assert partition_options(None, None, None, None) == {}
    assert partition_options("claim_id", 1, 1000, 8) == {
        "partitionColumn": "claim_id", "lowerBound": "1", "upperBound": "1000",
        "numPartitions": "8"}
    assert partition_options("claim_id", 5, 5, 4)["upperBound"] == "6"
    with pytest.raises(ValueError):
        partition_options("claim_id", None, 10, 4)


def test_times_are_read_without_a_zone():
    assert read_options("jdbc:x", "claims", {"user": "reader"}, 50) == {
        "url": "jdbc:x", "dbtable": "claims", "fetchsize": "50", "preferTimestampNTZ": "true", "user": "reader"}


def test_modes():
    assert MODES["replace"] == "overwrite" and MODES["append"] == "append"


def test_sized_conf():
    from gleaner.session import PARTITION_BYTES, sized_conf

    small = sized_conf(10 * 1024 * 1024, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = sized_conf(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // PARTITION_BYTES
