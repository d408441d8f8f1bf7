"""Property checks: merging property changes delivery by delivery, in any
split and order, gives the same table as one batch over all lines.  Lines are
generated for the test."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickwell.plans import catalog
from clickwell.streaming.jobs import merge_property_changes
from tests.builders import property_lines

line = st.tuples(st.one_of(st.none(), st.integers(0, 5)),          # timestamp
                 st.one_of(st.none(), st.integers(1, 3)),          # itemid
                 st.sampled_from(["p", "P", "categoryid", None]),  # property
                 st.one_of(st.none(), st.sampled_from(["", "a", "b", "9", "10", "ä"])))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=25), cuts=st.lists(st.integers(0, 25), max_size=3),
       order=st.randoms(use_true_random=False))
def test_any_split_and_order_gives_the_same_table(spark, lines, cuts, order):
    shuffled = list(lines)
    order.shuffle(shuffled)
    bounds = sorted({c % (len(shuffled) + 1) for c in cuts} | {0, len(shuffled)})
    state = None
    for lo, hi in zip(bounds, bounds[1:]):
        if hi > lo:
            state = merge_property_changes(state, property_lines(spark, shuffled[lo:hi])).checkpoint()
    whole = catalog.current_properties(property_lines(spark, lines))
    got = sorted(map(tuple, state.collect()), key=repr)
    want = sorted(map(tuple, whole.collect()), key=repr)
    assert got == want
