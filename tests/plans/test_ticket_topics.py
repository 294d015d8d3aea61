"""Test that topics depend only on ticket text, align with reporter-assigned kinds, and have the correct keywords."""

import re
from collections import Counter, defaultdict

import pytest

from tests.support import make_df, sorted_rows, run_sql, ticket
from trackmill.plans.learning.ticket_topics import find_topics, ticket_topics


def test_topic_purity_and_keywords_on_sample_data(spark, sample_dir):
    tickets = sorted_rows(
        run_sql(
            sample_dir,
            "SELECT ticket_id, kind, concat_ws(' ', title, description) FROM tickets",
        )
    )
    term_sets = {
        key: {term.lower() for term in re.findall(r"[^\W_]+", text)}
        for key, _, text in tickets
    }
    doc_freqs = Counter(term for terms in term_sets.values() for term in terms)
    n_docs = sum(map(bool, term_sets.values()))
    topics = defaultdict(list)
    kind_counts = defaultdict(Counter)
    for (key, kind, _), (actual_key, *topic) in zip(
        tickets, sorted_rows(ticket_topics(spark, sample_dir)), strict=True
    ):
        assert key == actual_key and (topic == [None] * 3) == (not term_sets[key])
        if term_sets[key]:
            topics[*topic].append(key)
            kind_counts[topic[0]].update([kind] if kind else [])

    assert len(topics) <= 10
    assert sum(max(counts.values()) for counts in kind_counts.values()) > 0.6 * sum(
        map(Counter.total, kind_counts.values())
    )
    for (topic_id, size, keywords), ticket_ids in topics.items():
        topic_doc_freqs = Counter(term for key in ticket_ids for term in term_sets[key])
        scores = {
            term: count / size - doc_freqs[term] / n_docs
            for term, count in topic_doc_freqs.items()
        }
        assert (topic_id, size) == (min(ticket_ids), len(ticket_ids))
        assert [scores[term] for term in keywords.split()] == pytest.approx(
            sorted(scores.values())[:-6:-1]
        )


def test_separates_topics_regardless_of_kind_and_partitioning(spark, at_scale):
    titles = ["Disk full, disk", "invoice refund überfällig", "login password"]
    tickets = [ticket(n, title=titles[n % 3], kind=str(n % 2)) for n in range(12)] + [
        ticket(12, description="?!")
    ]
    keywords = ["disk full", "invoice refund überfällig", "login password"]
    expected = [(n, n % 3, 4, keywords[n % 3]) for n in range(12)] + [
        (12, None, None, None)
    ]
    assert (
        sorted_rows(find_topics(make_df(spark, "tickets", tickets).repartition(5), 3))
        == expected
    )


@pytest.mark.parametrize(
    ("tickets", "expected"),
    [([], []), ([ticket(4, title="Word")], [(4, 4, 1, "word")])],
)
def test_empty_or_single_ticket_input(spark, tickets, expected):
    assert sorted_rows(find_topics(make_df(spark, "tickets", tickets))) == expected
