"""Arguments are validated before any DataFrame is accessed, so the tests pass None for DataFrames."""

import random

import pytest

from gridloom import DENOISE, LIFE, Rule
from gridloom.jobs.boards import sweep_sizes
from gridloom.jobs.cleaning import clean_resumably, sweep_levels
from gridloom.jobs.readings import clean_and_publish
from gridloom.operators.bands import map_bands
from gridloom.operators.catalog import with_fixed_extent
from gridloom.operators.focal import smooth
from gridloom.operators.passes import filter_passes, filter_until_stable
from gridloom.operators.patterns import find_pattern_matches
from gridloom.operators.pyramid import build_pyramid
from gridloom.operators.regions import hysteresis_threshold
from tests import brute_force
from tests.helpers import random_cells

INVALID_CALLS = {
    "fill count must be at least 1": lambda: Rule({0, 3}, {2}),
    "keep count must be at most 8": lambda: Rule({3}, {9}),
    "keep count must be an integer": lambda: Rule({3}, {None}),
    "expected a rule": lambda: Rule.parse("3/23"),
    "passes must be at least 0": lambda: filter_passes(None, LIFE, -1),
    "may oscillate": lambda: filter_until_stable(None, LIFE),
    "bands must be at least 1": lambda: map_bands(None, 0, abs),
    "bands must be an integer": lambda: clean_and_publish(None, None, "out", LIFE, 2.5),
    "height must be at least 1": lambda: with_fixed_extent(None, 0, 5),
    "level range 2..1 is reversed": lambda: build_pyramid(None, 2, 1),
    "level range 3..0 is reversed": lambda: sweep_levels(
        None, None, "out", LIFE, 4, 3, 0
    ),
    "got -4": lambda: sweep_levels(None, None, "out", LIFE, -4, 0, 3),
    "power range 5..3 is reversed": lambda: sweep_sizes(None, "out", 5, 3),
    "first power must be at least 0": lambda: sweep_sizes(None, "out", -1, 3),
    "last power must be an integer": lambda: sweep_sizes(None, "out", 3, "5"),
    "stop_after must be at most 3": lambda: clean_resumably(
        None, None, "", LIFE, 3, stop_after=4
    ),
    "odd number": lambda: smooth(None, [1, 1]),
    "rows and columns 1 to 3": lambda: find_pattern_matches(None, [(0, 1)]),
    "above the strong": lambda: hysteresis_threshold(None, 5, 4),
}


@pytest.mark.parametrize("message", INVALID_CALLS)
def test_rejects_invalid_arguments(message):
    with pytest.raises(ValueError, match=message):
        INVALID_CALLS[message]()


def test_rules_round_trip_through_string_notation():
    assert Rule.parse("B3/S32") == LIFE
    assert Rule.parse(str(DENOISE)) == DENOISE


def test_rules_marked_convergent_reach_fixed_point():
    rng = random.Random(1)
    threshold_rules = [
        Rule(range(f, 9), range(k, 9)) for f in range(1, 10) for k in range(10)
    ]
    assert DENOISE.settles
    for rule in filter(lambda rule: rule.settles, threshold_rules):
        cells = random_cells(9, 9, rng.uniform(0.3, 0.7), rng.random())
        final_cells = brute_force.run_passes(9, 9, cells, rule, 100)
        assert brute_force.run_passes(9, 9, final_cells, rule) == final_cells
