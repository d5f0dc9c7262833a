import pytest
from pyspark.sql import functions as F

from coldtrail.functions.text import has_wrong_type, is_plain, is_single_object

# Payloads made up for the test; those from the third on are damaged or unusual on purpose.
PAYLOADS = [
    ('{"event_id":"e","device_id":"d","temperature_c":-1.5,"door_open":false,"battery_pct":5}', True),
    ('{ "event_id" : "e" ,\n "door_open" : true }', True),
    ('{"event_id":"e"}}', False), ('{"event_id":"e"}{"event_id":"f"}', False), ('{"event_id":true}', False),
    ('{"temperature_c":"NaN"}', False), ('{"event_id":{"a":"b"}}', False), ('{"event_id":"a\\"b"}', False),
    ('{"event_id":["e"]}', False), (' {"event_id":"e"}', False), ('{"event_id":"e"}\n', False), ("", False), ("{}", False),
    ('{"note":"e"}', False),
]


@pytest.mark.parametrize("payload,plain", PAYLOADS)
def test_plain_payloads_need_no_closer_look(spark, payload, plain):
    row = spark.createDataFrame([(payload,)], "t string").select(
        is_plain(F.col("t")), is_single_object(F.col("t")), has_wrong_type(F.col("t"))).first()
    assert row[0] == plain
    assert not plain or (row[1], row[2]) == (True, False)
