"""Property tests: rendering valid fields and parsing them gives the fields back."""

from __future__ import annotations

import datetime as dt
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from logmill.functions import patterns as P
from logmill.operators import parse
from tests.conftest import lines_frame

token = st.text(alphabet=string.ascii_letters + string.digits + "/-_.%?=&~", min_size=1, max_size=30)
host = st.builds(lambda a, b: f"{a}.{b}", st.text(string.ascii_lowercase + string.digits, min_size=1, max_size=12),
                 st.text(string.ascii_lowercase, min_size=2, max_size=8))
moment = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 12, 31)).map(
    lambda t: t.replace(microsecond=0)
)
record = st.tuples(host, moment, st.sampled_from(["+", "-"]), token, token, token,
                   st.integers(100, 599), st.one_of(st.none(), st.integers(0, 2**40)))


def render(r) -> str:
    h, t, sign, method, endpoint, protocol, status, size = r
    stamp = f"{t.day:02d}/{P.MONTHS[t.month - 1]}/{t.year:04d}:{t.hour:02d}:{t.minute:02d}:{t.second:02d} {sign}0000"
    return f'{h} - - [{stamp}] "{method} {endpoint} {protocol}" {status} {"-" if size is None else size}'


@settings(max_examples=8, deadline=None)
@given(st.lists(record, min_size=1, max_size=40))
def test_render_then_parse_round_trips(spark, records):
    rows = lines_frame(spark, [render(r) for r in records]).transform(parse.clean_logs).collect()
    got = sorted((r.host, r.time, r.method, r.endpoint, r.protocol, r.status, r.content_size) for r in rows)
    want = sorted((h, t, m, e, p, s, 0 if z is None else z) for h, t, _, m, e, p, s, z in records)
    assert got == want


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=80)), min_size=1, max_size=60))
def test_arbitrary_text_never_raises(spark, lines):
    df = lines_frame(spark, lines)
    parsed = df.transform(parse.parse_log_lines).transform(parse.parse_event_time).collect()
    assert len(parsed) == len(lines)
