import bisect
import re
from collections import defaultdict

import pytest

from opsframe.plans.alarms import composite, expected_sql
from opsframe.plans.alarms.composite import alarm_composite_history, composite_history
from opsframe.plans.alarms.drills import alarm_forced_composites
from opsframe.plans.alarms.history import alarm_state_history
from opsframe.plans.services.episodes import login_anomaly_episodes, threshold_episodes
from opsframe.sinks.table import Table
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    pairs,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

NO_DATA = "INSUFFICIENT_DATA"
STATE_CHANGES_SCHEMA = "alarm_name string, changed_at timestamp_ntz, new_state string"
MINUTE_METRICS_SCHEMA = """
    service string, period_start timestamp_ntz, samples bigint, errors bigint, orders bigint, logins bigint,
    signups bigint"""


class ReferenceCompositeEvaluator:
    """Reference implementation that re-evaluates each composite alarm per timestamp by recursive text substitution."""

    TEST = re.compile(r"(ALARM|OK|INSUFFICIENT_DATA) *\( *([^ ()]*) *\)")

    def __init__(self, rules, metric_changes):
        self.rules = {
            r["alarm_name"]: r["rule_text"]
            for r in rules
            if r["kind"] == "composite" and r["rule_text"]
        }
        self.times = defaultdict(list)
        self.states = defaultdict(lambda: [NO_DATA])
        for change in sorted(metric_changes, key=lambda change: change["changed_at"]):
            self.times[change["alarm_name"]].append(change["changed_at"])
            self.states[change["alarm_name"]].append(change["new_state"])

    def state(self, name, time):
        if name not in self.rules:
            return self.states[name][bisect.bisect_right(self.times[name], time)]
        expr = self.TEST.sub(
            lambda match: f" {self.state(match[2], time) == match[1]} ",
            f"({self.rules[name]})",
        )
        while "(" in expr:
            expr = re.sub(
                r"\(([^()]*)\)", lambda match: f" {self.flat_value(match[1])} ", expr
            )
        return "ALARM" if "True" in expr else "OK"

    @staticmethod
    def flat_value(expr):
        terms = (term.split("AND") for term in expr.split("OR"))
        return any(
            all(("True" in factor) != factor.count("NOT") % 2 for factor in term)
            for term in terms
        )

    def judged_at(self, name, path=()):
        """Return the state change times of the underlying metric alarms, or None if the dependencies have a cycle."""
        if name not in self.rules:
            return set(self.times[name])
        if name in path:
            return None
        child_times = [
            self.judged_at(child, (*path, name))
            for _, child in self.TEST.findall(self.rules[name])
        ]
        return None if None in child_times else set().union(*child_times)

    def changes(self):
        for name in self.rules:
            old = NO_DATA
            for time in sorted(self.judged_at(name) or ()):
                if (new := self.state(name, time)) != old:
                    yield name, time, old, new
                    old = new


def test_composite_history_matches_reference_evaluator(spark, data_dir):
    metric_changes = run_sql(expected_sql.STATE_HISTORY, data_dir).to_pylist()
    expected = list(
        ReferenceCompositeEvaluator(
            read_rows(data_dir, "alarm_rules"), metric_changes
        ).changes()
    )
    assert expected
    assert_same_rows(
        collect_sorted_tuples(alarm_composite_history(spark, data_dir)), expected
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_nested_composites_resolve_before_first_evaluation_and_cycles_are_reported(
    spark,
):
    rule_texts = {
        "quiet": "NOT ALARM(late)",
        "outer": "ALARM(quiet) AND ALARM(early) AND INSUFFICIENT_DATA(blank)",
        "swap": "ALARM(early) OR ALARM(late)",
        "typo": "OK(__import__)",
        "loop": "ALARM(loop) OR ALARM(early)",
        "above_loop": "ALARM(early) OR ALARM(loop)",
        "blank": None,
    }
    rules = [
        {"alarm_name": name, "kind": "composite", "rule_text": text}
        for name, text in rule_texts.items()
    ]
    rules += [{"alarm_name": name, "kind": "metric"} for name in ("early", "late")]
    changes = [
        ("early", at(60), "ALARM"),
        ("early", at(120), "OK"),
        ("late", at(120), "ALARM"),
    ]
    history_df, problems_df = composite_history(
        make_df(spark, "alarm_rules", rules),
        make_df(spark, STATE_CHANGES_SCHEMA, changes),
    )
    assert collect_sorted_tuples(history_df) == [
        ("outer", at(60), NO_DATA, "ALARM"),
        ("outer", at(120), "ALARM", "OK"),
        ("quiet", at(120), NO_DATA, "OK"),
        ("swap", at(60), NO_DATA, "ALARM"),
    ]
    assert collect_sorted_tuples(problems_df) == [
        ("above_loop", "cycle", None),
        ("loop", "cycle", None),
        ("typo", "unknown", "__import__"),
    ]


def make_composite_rules(spark, **rule_texts):
    rules = [
        {"alarm_name": name, "kind": "composite", "rule_text": text}
        for name, text in rule_texts.items()
    ]
    return make_df(spark, "alarm_rules", rules)


@pytest.mark.usefixtures("like_a_cluster")
def test_composite_with_many_inputs_and_changes_is_evaluated_in_time_slices(
    spark, monkeypatch
):
    monkeypatch.setattr(composite, "MAX_TIMES_PER_TASK", 0)
    # The inputs enter ALARM in sequence. Each interval overlaps the next, except for a gap after every 500th input.
    changes = [(f"a{n}", at(10 * n), "ALARM") for n in range(2000)]
    changes += [
        (f"a{n}", at(10 * n + (5 if n % 500 == 499 else 15)), "OK") for n in range(2000)
    ]
    rules_df = make_composite_rules(
        spark,
        wide=" OR ".join(f"ALARM(a{n})" for n in range(2000)),
        cut="ALARM(a1) AND (OK(a2)",
    )
    history_df, problems_df = composite_history(
        rules_df, make_df(spark, STATE_CHANGES_SCHEMA, changes)
    )
    expected = [
        (at(5000 * i + offset), new)
        for i in range(4)
        for offset, new in ((0, "ALARM"), (4995, "OK"))
    ]
    assert collect_sorted_tuples(history_df, "changed_at", "new_state") == expected
    assert collect_sorted_tuples(problems_df.filter("problem != 'unknown'")) == [
        ("cut", "malformed", None)
    ]


def test_forced_composites_match_reference_evaluator(spark, data_dir):
    rules = read_rows(data_dir, "alarm_rules")
    baseline = ReferenceCompositeEvaluator(
        rules, run_sql(expected_sql.STATE_HISTORY, data_dir).to_pylist()
    )
    spans = run_sql(expected_sql.OVERRIDE_SPANS, data_dir).to_pylist()

    def get_effective_change(name, time):
        active = (
            s
            for s in spans
            if s["alarm_name"] == name and s["forced_at"] <= time < s["ends_at"]
        )
        state = next(
            (span["forced_state"] for span in active), baseline.state(name, time)
        )
        return {"alarm_name": name, "changed_at": time, "new_state": state}

    change_points = {
        (span["alarm_name"], span[bound])
        for span in spans
        for bound in ("forced_at", "ends_at")
    }
    change_points |= {
        (name, time) for name, times in baseline.times.items() for time in times
    }
    changes = ReferenceCompositeEvaluator(
        rules, [get_effective_change(*point) for point in change_points]
    ).changes()
    expected = [
        (name, time, old, new, new != baseline.state(name, time))
        for name, time, old, new in changes
    ]
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(
        collect_sorted_tuples(alarm_forced_composites(spark, data_dir)), expected
    )


def test_missing_data_follows_treat_missing_setting(spark, tmp_path):
    def make_alarm(name, **overrides):
        metric = {
            "metric_namespace": "App",
            "metric_name": "Errors",
            "dims": pairs(Service="a"),
            "statistic": "Sum",
        }
        condition = {
            "period_s": 60,
            "comparison": ">=",
            "threshold": 5.0,
            "evaluation_periods": 2,
        }
        return {
            "alarm_name": name,
            "kind": "metric",
            **metric,
            **condition,
            **overrides,
        }

    def make_point(minute, value, service="a"):
        return (
            "App",
            "Errors",
            pairs(Endpoint="/", Service=service),
            None,
            value,
            at(minutes=minute),
            at(),
        )

    rules = [
        make_alarm("good", treat_missing="notBreaching"),
        make_alarm("ignored"),
        make_alarm("broken", threshold=None),
    ]
    points = [
        make_point(0, 4.0),
        make_point(1, 5.0),
        make_point(2, 8.0),
        make_point(30, 0.0, "other"),
    ]
    history_df = alarm_state_history(
        spark,
        write_tables(tmp_path / "in", alarm_rules=rules, metric_points=points),
        tmp_path,
    )
    assert collect_sorted_tuples(
        history_df, "alarm_name", "changed_at", "new_state"
    ) == [
        *[
            ("good", at(minutes=2), "OK"),
            ("good", at(minutes=3), "ALARM"),
            ("good", at(minutes=4), "OK"),
        ],
        *[
            ("ignored", at(minutes=2), "OK"),
            ("ignored", at(minutes=3), "ALARM"),
            ("ignored", at(minutes=5), NO_DATA),
        ],
    ]
    assert collect_sorted_tuples(Table(spark, tmp_path / "skipped_alarms").read()) == [
        ("broken", "threshold")
    ]


def test_service_threshold_boundaries(spark):
    service_counts = {
        "5 errors": (100, 5, 0),
        "4 errors": (100, 4, 0),
        "41 orders": (41, 0, 41),
        "40 orders": (40, 0, 40),
        "25 percent": (4, 1, 0),
        "10 percent": (10, 1, 0),
        "no samples": (0, 1, 0),
    }
    metrics_df = make_df(
        spark,
        MINUTE_METRICS_SCHEMA,
        [(service, at(), *counts, 0, 0) for service, counts in service_counts.items()],
    )
    assert collect_sorted_tuples(threshold_episodes(metrics_df)) == [
        ("25 percent", "high_error_rate", at(60), at(120), 1, 25.0),
        ("41 orders", "high_orders_volume", at(300), at(600), 1, 41.0),
        ("5 errors", "high_error_count", at(120), at(240), 1, 5.0),
    ]


@pytest.mark.parametrize("level", [100, 10**11])
def test_login_count_on_anomaly_band_boundary_does_not_breach(spark, level):
    # Five values of -1, five of +1 and one 0 have a mean of 0 and a sample standard deviation of exactly 1.
    baseline = [-1, 1] * 5 + [0]
    series = {"on the edge": [*baseline, 2, 20, 90], "outside": [*baseline, 3, 20, 90]}
    metric_rows = [
        (service, at(minutes=minute), 0, 0, 0, level + offset, 0)
        for service, offsets in series.items()
        for minute, offset in enumerate(offsets)
    ]
    assert collect_sorted_tuples(
        login_anomaly_episodes(make_df(spark, MINUTE_METRICS_SCHEMA, metric_rows))
    ) == [("outside", at(minutes=14), at(minutes=15), 3, level + 90)]
