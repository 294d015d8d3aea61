"""Evaluate the models on tickets created after the training cutoff and check for data leakage."""

import math
import random
import re
import statistics
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    timestamp_at,
    change,
    make_df,
    make_member,
    sorted_rows,
    run_sql,
    ticket,
    work_done,
    write_tables,
)
from trackmill.plans.learning.assignee_suggestions import (
    PRIOR_TICKETS,
    assignee_suggestions,
    suggest_assignees,
    suggest_for_new_tickets,
)
from trackmill.plans.learning.backlog_forecast import (
    backlog_forecast,
    simulate_days_to_completion,
)
from trackmill.plans.learning.lead_time_model import (
    backtest_lead_times,
    lead_time_model,
)
from trackmill.plans.learning.similar_earlier_tickets import (
    EXACT_RATIOS,
    PruningRatios,
    TicketIndex,
    find_similar_tickets,
    similar_earlier_tickets,
)
from trackmill.plans.learning.ticket_kind_classifier import (
    classify_new_tickets,
    ticket_kind_classifier,
)
from trackmill.plans.tracker import QUARTER_END


def new_ticket(ticket_id, **fields):
    return ticket(ticket_id, created_at=QUARTER_END, **fields)


class TestKindClassifier:
    @pytest.fixture
    def classify(self, spark, tmp_path):
        return lambda tickets: sorted_rows(
            classify_new_tickets(
                make_df(spark, "tickets", tickets), str(tmp_path / "model")
            )
        )

    def test_held_out_accuracy_and_calibration(self, spark, sample_dir, tmp_path):
        holdout_query = "SELECT ticket_id, kind FROM tickets WHERE created_at >= '2024-10-01' OR kind IS NULL"
        labels = dict(sorted_rows(run_sql(sample_dir, holdout_query)))
        predictions = sorted_rows(
            ticket_kind_classifier(spark, sample_dir, str(tmp_path))
        )
        assert [ticket_id for ticket_id, *_ in predictions] == sorted(labels)
        hits, confidences = zip(
            *(
                (kind == labels[key], prob)
                for key, kind, prob in predictions
                if labels[key]
            )
        )
        assert statistics.mean(hits) > 0.75
        assert statistics.mean(confidences) == pytest.approx(
            statistics.mean(hits), abs=0.05
        )
        assert len(list(tmp_path.glob("model-*"))) == 1

    def test_predictions_depend_only_on_full_ticket_text(self, classify):
        train_rows = [ticket(n, kind="bug", title="Crash the") for n in range(20)]
        train_rows += [
            ticket(n, kind="", description="wish THE") for n in range(20, 50)
        ]
        test_rows = [
            new_ticket(100, title="CRASH", kind="never seen"),
            new_ticket(101, description="filler " * 20_000 + "crash", kind=""),
            ticket(102, title="wish"),
            new_ticket(103),
        ]
        uppercase, long_text, unlabelled, blank = classify(train_rows + test_rows)
        assert uppercase[1:] == long_text[1:]
        assert (uppercase[1], unlabelled[1]) == ("bug", "")
        assert blank[1:] == ("", pytest.approx(0.6, abs=0.01))

    def test_supports_many_classes(self, classify):
        train_rows = [
            ticket(n, kind=f"kind {n % 201}", title=f"word{n % 201}")
            for n in range(603)
        ]
        test_rows = [new_ticket(1000 + n, title=f"word{n}") for n in range(201)]
        assert [kind for _, kind, _ in classify(train_rows + test_rows)] == [
            f"kind {n}" for n in range(201)
        ]

    def test_large_vocabulary_retains_weakest_predictive_term(self, classify):
        many_words = " ".join(f"w{n}" for n in range(56_000))
        train_rows = [ticket(n, kind="wordy", description=many_words) for n in range(7)]
        train_rows += [
            ticket(n, kind="terse", title="faint" if n < 16 else None)
            for n in range(10, 17)
        ]
        weak_signal, blank = classify(
            [*train_rows, new_ticket(100, title="faint"), new_ticket(101)]
        )
        assert weak_signal[1] == "terse" and weak_signal[2] > 0.9 > blank[2]

    def test_single_class_without_training_text(self, classify):
        assert classify([ticket(1, kind="bug"), new_ticket(2, title="x")]) == [
            (2, "bug", 1.0)
        ]

    def test_no_training_data(self, classify):
        assert classify([ticket(1), new_ticket(2, kind="bug")]) == [
            (1, None, None),
            (2, None, None),
        ]


class TestLeadTimeModel:
    @pytest.fixture
    def backtest(self, spark):
        def run(tickets, changes):
            tables = make_df(spark, "tickets", tickets), make_df(
                spark, "ticket_changes", changes
            )
            return sorted_rows(backtest_lead_times(*tables))

        return run

    def test_held_out_error_beats_median_baseline(self, spark, sample_dir):
        training_hours_query = """
            SELECT epoch(min(changed_at) - created_at) / 3600 AS lead_hours
            FROM tickets JOIN ticket_changes USING (ticket_id)
            WHERE field_name = 'status' AND lower(trim(new_value)) = 'done'
              AND changed_at >= created_at AND changed_at < '2024-10-01'
            GROUP BY ticket_id, created_at"""
        median = statistics.median(
            hours for (hours,) in sorted_rows(run_sql(sample_dir, training_hours_query))
        )
        completed = sorted_rows(
            lead_time_model(spark, sample_dir).filter("actual_hours IS NOT NULL")
        )
        error = sum(
            abs(math.log1p(predicted) - math.log1p(actual))
            for _, predicted, actual in completed
        )
        assert error < 0.85 * sum(
            abs(math.log1p(median) - math.log1p(actual)) for *_, actual in completed
        )

    def test_post_cutoff_changes_do_not_affect_predictions(self, backtest):
        tickets = [
            ticket(n, priority=["low", " URGENT"][n % 2], estimate_minutes=n)
            for n in range(20)
        ]
        changes = [
            change(n, n, timestamp_at(hours=[100, 2][n % 2]), "Done") for n in range(20)
        ]
        tickets += [
            new_ticket(100, priority="urgent"),
            new_ticket(101, priority="low", board_id=77, estimate_minutes=2**31 - 1),
            ticket(102),
        ]
        before = backtest(tickets, changes)
        after = backtest(
            tickets, changes + [change(n, n, QUARTER_END, "done") for n in (100, 102)]
        )
        assert [row[1] for row in after] == pytest.approx([row[1] for row in before])
        assert [row[2] for row in after] == [0.0, None]
        assert 0 <= before[0][1] < 5 and 50 < before[1][1] < 200

    def test_lead_time_over_ten_years(self, backtest):
        predictions = backtest(
            [ticket(1, created_at=timestamp_at(-5000)), new_ticket(2)],
            [change(1, 1, timestamp_at(), "done")],
        )
        assert predictions == [(2, pytest.approx(5000 * 24), None)]

    def test_single_training_example(self, backtest):
        predictions = backtest(
            [ticket(1), new_ticket(2)], [change(1, 1, timestamp_at(hours=5), "done")]
        )
        assert predictions == [(2, pytest.approx(5), None)]

    def test_no_training_data(self, backtest):
        assert backtest(
            [ticket(1), new_ticket(2)], [change(1, 1, timestamp_at(-1), "done")]
        ) == [(2, None, None)]


class TestAssigneeSuggestions:
    @pytest.fixture
    def suggest(self, spark):
        members = make_df(
            spark,
            "members",
            [
                make_member(1, "ada"),
                make_member(2, "bo"),
                make_member(3, "cy"),
                make_member(4, "bot", True),
            ],
        )
        tickets = make_df(
            spark,
            "tickets",
            [ticket(1), ticket(2), ticket(3), new_ticket(9, board_id=5)],
        )

        def run(changes):
            return sorted_rows(
                suggest_for_new_tickets(
                    tickets, make_df(spark, "ticket_changes", changes), members
                )
            )

        return run

    def test_held_out_hit_rate(self, spark, sample_dir):
        first_assignees_query = """
            SELECT ticket_id, first(member_id ORDER BY changed_at, change_id) AS member_id
            FROM tickets JOIN ticket_changes USING (ticket_id) JOIN members ON login = lower(trim(new_value))
            WHERE field_name = 'assignee' AND NOT is_bot AND created_at >= '2024-10-01'
            GROUP BY ticket_id"""
        ground_truth = set(sorted_rows(run_sql(sample_dir, first_assignees_query)))
        suggested = set(
            sorted_rows(
                assignee_suggestions(spark, sample_dir), "ticket_id", "member_id"
            )
        )
        assert set(Counter(ticket_id for ticket_id, _ in suggested).values()) == {3}
        assert len(ground_truth & suggested) > 0.33 * len(ground_truth)

    def test_suggestions_match_brute_force_ranking(self, spark, either_plan):
        rng = random.Random(0)
        train_rows = [
            (rng.choice([None, 1, 1, 2, n]), rng.randrange(3), rng.randrange(1 + n % 9))
            for n in range(90)
        ]
        contexts = [
            (reporter, board) for reporter in (None, *range(30)) for board in range(4)
        ]

        def get_top_members(reporter, board):
            reporter_assignees = [
                m for r, _, m in train_rows if r is not None and r == reporter
            ]
            groups = [
                reporter_assignees,
                [m for _, b, m in train_rows if b == board],
                [m for *_, m in train_rows],
            ]
            scores = {
                m: max(
                    group.count(m) / (len(group) + PRIOR_TICKETS) for group in groups
                )
                for m in groups[-1]
            }
            return sorted(scores, key=lambda m: (-scores[m], m))[:3]

        suggestions = suggest_assignees(
            spark.createDataFrame(
                train_rows, "reporter_id BIGINT, board_id BIGINT, member_id BIGINT"
            ),
            make_df(
                spark,
                "tickets",
                [
                    ticket(n, reporter_id=r, board_id=b)
                    for n, (r, b) in enumerate(contexts)
                ],
            ),
        )
        expected = [
            (n, rank, m)
            for n, context in enumerate(contexts)
            for rank, m in enumerate(get_top_members(*context), 1)
        ]
        assert sorted_rows(suggestions) == expected

    def test_only_first_human_assignees_before_cutoff_are_candidates(self, suggest):
        assignments = [
            (1, timestamp_at(0), "bot"),
            (1, timestamp_at(1), " BO"),
            (1, timestamp_at(2), "ada"),
            (2, QUARTER_END, "cy"),
            (9, timestamp_at(0), "cy"),
        ]
        assert suggest(
            [
                change(n, *assignment, "assignee")
                for n, assignment in enumerate(assignments)
            ]
        ) == [(9, 1, 2)]

    def test_no_training_data(self, suggest):
        assert suggest([]) == []


class TestBacklogForecast:
    @pytest.mark.parametrize(
        ("backlog", "daily"),
        [
            (1, [1] + [0] * 90),
            (40, [0] * 80 + [1] * 10 + [30]),
            (700, [n % 13 for n in range(91)]),
            (10, [5] * 91),
        ],
    )
    def test_simulated_quantiles_are_within_two_percentage_points_of_exact(
        self, backlog, daily
    ):
        incomplete_pmf, cdf = np.ones(1), [0.0]
        while cdf[-1] < 0.98:
            incomplete_pmf = np.convolve(
                incomplete_pmf, np.bincount(daily) / len(daily)
            )[:backlog]
            cdf.append(1 - incomplete_pmf.sum())
        for confidence, days in zip(
            (0.5, 0.85, 0.95),
            simulate_days_to_completion(backlog, daily, (0.5, 0.85, 0.95)),
        ):
            assert (
                np.searchsorted(cdf, confidence - 0.02)
                <= days
                <= np.searchsorted(cdf, confidence + 0.02)
            )

    def test_uses_only_latest_status_and_91_day_lookback(self, spark, tmp_path):
        window_start = QUARTER_END.replace(day=2)
        next_year = QUARTER_END.replace(2025, 1)
        tickets = [*map(ticket, range(1, 5)), ticket(5, created_at=next_year)]
        tickets += [ticket(6, board_id=2), ticket(7, board_id=3)]
        closures = [
            (1, window_start, " Done"),
            (2, QUARTER_END, "cancelled"),
            (3, next_year, "done"),
            (7, timestamp_at(), "done"),
        ]
        changes = [
            change(n, *event)
            for n, event in enumerate(
                [*closures, (4, timestamp_at(), "done"), (4, timestamp_at(), "open")]
            )
        ]
        data_dir = write_tables(tmp_path, tickets=tickets, ticket_changes=changes)
        days = simulate_days_to_completion(2, [1] + [0] * 90, (0.5, 0.85, 0.95))
        assert sorted_rows(backlog_forecast(spark, data_dir)) == [
            (1, 2, 1, *days),
            (2, 1, 0, None, None, None),
        ]

    def test_empty_tables(self, spark, tmp_path):
        assert backlog_forecast(spark, write_tables(tmp_path)).collect() == []


def make_similar_tickets(n_tickets):
    """Return tickets (two per timestamp), unit TF-IDF vectors, and expected `(ticket_id, match_rank, similarity)`."""
    # Synthetic titles use a small vocabulary, so a quarter of all pairs share a term.
    titles = np.random.default_rng(0).geometric(0.015, (n_tickets, 6))
    term_freqs = np.array(
        [np.bincount(title, minlength=titles.max() + 1) for title in titles]
    )
    vectors = term_freqs * np.log(
        n_tickets / np.maximum(np.count_nonzero(term_freqs, axis=0), 1)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for n, scores in enumerate(vectors @ vectors.T):
        top_scores = np.sort(scores[: n - n % 2])[::-1][:3]
        expected += [
            (n, rank, pytest.approx(score))
            for rank, score in enumerate(top_scores, 1)
            if score >= 0.3
        ]
    tickets = [
        ticket(n, created_at=timestamp_at(n // 2), title=" ".join(map(str, title)))
        for n, title in enumerate(titles)
    ]
    return tickets, vectors, expected


class TestSimilarTickets:
    def test_matches_brute_force_search_on_sample_data(self, spark, sample_dir):
        query = (
            "SELECT ticket_id, board_id, created_at, title, description FROM tickets"
        )
        tickets = sorted_rows(run_sql(sample_dir, query))
        term_freqs = {
            row[0]: Counter(
                re.findall(r"[^\W_]+", " ".join(filter(None, row[3:])).lower())
            )
            for row in tickets
        }
        doc_freqs = Counter(term for terms in term_freqs.values() for term in terms)
        vectors = {}
        for key, terms in term_freqs.items():
            weights = {
                term: n * math.log(len(tickets) / doc_freqs[term])
                for term, n in terms.items()
            }
            vectors[key] = {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }

        def cosine_similarity(left_id, right_id):
            return sum(
                weight * vectors[right_id].get(term, 0)
                for term, weight in vectors[left_id].items()
            )

        expected = []
        for key, board_id, created_at, *_ in tickets:
            earlier_ids = [
                row[0] for row in tickets if row[1] == board_id and row[2] < created_at
            ]
            scores = sorted(
                (cosine_similarity(key, earlier_id) for earlier_id in earlier_ids),
                reverse=True,
            )
            expected += [
                (key, rank, pytest.approx(score))
                for rank, score in enumerate(scores[:3], 1)
                if score >= 0.3
            ]
        actual = similar_earlier_tickets(spark, sample_dir).collect()
        assert (
            sorted((row.ticket_id, row.match_rank, row.similarity) for row in actual)
            == expected
        )
        assert all(
            row.similarity == pytest.approx(cosine_similarity(*row[:2]))
            for row in actual
        )

    def test_duplicate_tickets_match_earliest_three(self, spark, at_scale):
        duplicates = [
            ticket(
                n, created_at=timestamp_at(n // 2), title="Disk full", description="the"
            )
            for n in range(40)
        ]
        others = [
            ticket(50, created_at=timestamp_at(99), title="disk full the", board_id=2),
            ticket(51, title="THE"),
        ]
        actual = sorted_rows(
            find_similar_tickets(make_df(spark, "tickets", duplicates + others))
        )
        pairs = [
            (new, old) for new in range(40) for old in range(3) if old // 2 < new // 2
        ]
        assert actual == [(new, old, old + 1, pytest.approx(1)) for new, old in pairs]

    def test_pruning_keeps_long_near_duplicates_and_adapts_to_low_weight_term_matches(
        self, spark
    ):
        def make_text(*starts):
            return " ".join(f"w{start + n}" for start in starts for n in range(40))

        texts = [
            make_text(0, 100),
            make_text(0, 100) + " again",
            make_text(200, 300),
            make_text(200, 400),
            *map(make_text, range(500, 900, 50)),
        ]
        texts = [
            f"{text} {f'a{n // 2}{n // 3} b{n // 2}{n // 3} ' * 2}"
            for n, text in enumerate(texts)
        ]
        tickets = [
            ticket(n, created_at=timestamp_at(n), title=text)
            for n, text in enumerate(texts)
        ]
        index = TicketIndex(
            make_df(
                spark,
                "tickets",
                [*tickets, ticket(99, board_id=2, title="a10 b10 a11 b11")],
            )
        )
        assert {(1, 0), (3, 2)} & set(
            sorted_rows(index.candidates(PruningRatios()))
        ) == {(1, 0)}
        assert (3, 2) in sorted_rows(index.candidates(index.measure_shares()))

    def test_thresholds_increase_after_three_guaranteed_matches(self, spark):
        tickets = [
            ticket(
                n, created_at=timestamp_at(n), title=f"{'outage ' * 9 * (n < 5)} own{n}"
            )
            for n in range(30)
        ]
        (fourth_id, threshold), (fifth_id, _) = sorted_rows(
            TicketIndex(make_df(spark, "tickets", tickets)).thresholds
        )
        assert (fourth_id, fifth_id) == (3, 4) and 0.7 < threshold < 0.95

    def test_large_board_avoids_shuffling_ticket_pairs(self, spark):
        tickets, _, expected = make_similar_tickets(2000)
        with work_done(spark) as metrics:
            actual = sorted_rows(
                find_similar_tickets(make_df(spark, "tickets", tickets)),
                "ticket_id",
                "match_rank",
                "similarity",
            )
        assert metrics["rows"] < 40 * len(tickets)
        assert actual == expected

    def test_splitting_board_into_blocks_preserves_all_matches(self, spark, at_scale):
        tickets, _, expected = make_similar_tickets(200)
        matches_df = TicketIndex(
            make_df(spark, "tickets", tickets), block_words=400
        ).matches(EXACT_RATIOS)
        assert (
            sorted_rows(matches_df, "ticket_id", "match_rank", "similarity") == expected
        )

    def test_no_tickets(self, spark):
        assert find_similar_tickets(make_df(spark, "tickets")).collect() == []
