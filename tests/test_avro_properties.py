"""Property: any wire row encodes to bytes the separate decoder reads back exactly."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.brute import framed_record
from tickwise.functions.avro import with_encoded_value
from tickwise.schemas import WIRE_FIELDS, WIRE_SCHEMA

# The version-1 value schema, written out from the wire field list.
SCHEMA = {
    "type": "record", "name": "Tick",
    "fields": [{"name": n, "type": list(t) if isinstance(t, tuple) else t} for n, t in WIRE_FIELDS],
}

longs = st.one_of(st.none(), st.integers(min_value=-2**63, max_value=2**63 - 1))
texts = st.one_of(st.none(), st.text(max_size=300))
required = st.text(max_size=40)


def row_strategy():
    fields = {}
    for name, t in WIRE_FIELDS:
        if t == "string":
            fields[name] = required
        elif t[1] == "long":
            fields[name] = longs
        else:
            fields[name] = texts
    return st.fixed_dictionaries(fields)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy(), min_size=1, max_size=40))
def test_encode_round_trip(spark, rows):
    df = spark.createDataFrame([tuple(r[n] for n in WIRE_SCHEMA.names) for r in rows], WIRE_SCHEMA)
    encoded = with_encoded_value(df.coalesce(1), 100001).select("value").collect()
    schemas = {100001: json.loads(json.dumps(SCHEMA))}
    for r, e in zip(rows, encoded):
        sid, rec = framed_record(bytes(e.value), schemas)
        assert sid == 100001 and rec == r
