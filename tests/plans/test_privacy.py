"""Test that purges and pseudonymised releases are atomic. All names and secrets are synthetic."""

from hashlib import sha256

import pytest

from tests.support import (
    timestamp_at,
    change,
    comment,
    make_df,
    make_member,
    sorted_rows,
    stopping_once,
    ticket,
    make_worklog,
)
from trackmill.plans.upkeep import tracker_pseudonymised_release as release_module
from trackmill.plans.upkeep.ticket_retention_purge import (
    PurgeError,
    TrackerRetentionStore,
)
from trackmill.plans.upkeep.tracker_pseudonymised_release import (
    PseudonymisedRelease,
    ReleaseError,
)


def alias(member_id):
    return sha256(f"pepper{member_id}".encode()).hexdigest()[:32]


class TestPurge:
    @pytest.fixture
    def tracker(self, spark, tmp_path):
        """Build a store where open ticket 1 depends on 2, which depends on 3. No known ticket depends on 4 or 5."""
        links = [
            (2, 3, "duplicates"),
            (4, 5, "duplicates"),
            (4, 4, "relates"),
            (1, 5, "blocks"),
            (99, 4, "duplicates"),
        ]
        tables = {
            "tickets": [
                ticket(1, parent_id=2),
                ticket(2),
                ticket(3, parent_id=99),
                ticket(4, parent_id=1),
                ticket(5),
            ],
            "ticket_changes": [
                change(n, n, timestamp_at(), " Done") for n in (2, 3, 4, 4, 5, 99)
            ],
            "ticket_comments": [
                comment(1, 4, timestamp_at()),
                comment(2, 3, timestamp_at()),
            ],
            "ticket_links": [
                dict(zip(("from_ticket_id", "to_ticket_id", "link_type"), link))
                for link in links
            ],
            "worklogs": [
                make_worklog(
                    entry_id, timestamp_at(), 5, revision=revision, ticket_id=ticket_id
                )
                for entry_id, history in enumerate([(1, 4, None), (4, 1)])
                for revision, ticket_id in enumerate(history)
            ],
        }
        tracker = TrackerRetentionStore(spark, str(tmp_path))
        tracker.load(
            {name: make_df(spark, name, rows) for name, rows in tables.items()}
        )
        return tracker

    def sizes(self, tracker):
        return [
            table.read().count() for table in (*tracker.copies.values(), tracker.log)
        ]

    def test_purge_is_atomic_and_idempotent(self, tracker):
        with stopping_once("before"):
            tracker.purge()
        assert self.sizes(tracker) == [5, 6, 2, 5, 5, 0]
        tracker.purge()
        assert self.sizes(tracker) == [3, 3, 1, 1, 2, 4]
        retained = [(2, False, 0, 0, 0, 0), (3, False, 0, 0, 0, 0)]
        assert sorted_rows(tracker.log.read()) == [
            *retained,
            (4, True, 2, 1, 3, 3),
            (5, True, 1, 0, 2, 0),
        ]
        published_tables = tracker.store.manifest()["tables"]
        tracker.load({})
        tracker.purge()
        assert tracker.store.manifest()["tables"] == published_tables

    def test_row_count_mismatch_aborts_purge(self, tracker, monkeypatch):
        comments = tracker.copies["ticket_comments"]
        original_write = comments.write
        monkeypatch.setattr(
            comments,
            "write",
            lambda df, replacing: original_write(df.limit(0), replacing),
        )
        with pytest.raises(PurgeError, match="ticket_comments had 2 rows"):
            tracker.purge()
        assert tracker.store.manifest()["version"] == 1


class TestRelease:
    @pytest.fixture
    def release(self, spark, tmp_path):
        return PseudonymisedRelease(
            spark, str(tmp_path / "release"), str(tmp_path / "key")
        )

    def publish(self, spark, release):
        values = [
            (" Bo Jo ", "assignee"),
            ("ada!", "assignee"),
            (" ", "assignee"),
            ("ada!", "tag"),
        ]
        tables = {
            "tickets": [
                ticket(
                    1,
                    reporter_id=7,
                    title="ADA's @adam",
                    description="x@ada.org @@k K éada ada_ @",
                )
            ],
            "ticket_comments": [comment(1, 99, timestamp_at(), 50, "ask @nobody\n@")]
            * 2,
            "ticket_changes": [
                change(n, 1, timestamp_at(), *value) for n, value in enumerate(values)
            ],
        }
        members = make_df(
            spark,
            "members",
            [
                make_member(8, "ada"),
                make_member(7, "ada"),
                make_member(9, "k"),
                make_member(10, "bo jo"),
            ],
        )
        release.publish(
            {name: make_df(spark, name, rows) for name, rows in tables.items()},
            members,
            "pepper",
        )

    def test_aliases_match_across_columns_and_text_and_mapping_is_stored_separately(
        self, spark, release
    ):
        self.publish(spark, release)
        assert sorted_rows(release.records()) == [
            *(
                ("change", n, None, None, text)
                for n, text in enumerate([alias(10), "?", None, f"{alias(7)}!"])
            ),
            ("comment", 1, alias(50), None, "ask @?\n@"),
            (
                "ticket",
                1,
                alias(7),
                f"{alias(7)}'s @?",
                f"x@{alias(7)}.org @@{alias(9)} K é{alias(7)} ada_ @",
            ),
        ]
        assert sorted_rows(release.aliases.read()) == [
            (member_id, alias(member_id)) for member_id in (7, 8, 9, 10, 50)
        ]
        assert not any(
            source.account in table.read().columns
            for source, table in release.copies.items()
        )
        assert "aliases" not in release.store.manifest()["tables"]

    def test_alias_collision_or_row_count_mismatch_aborts_release(
        self, spark, release, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(
            ReleaseError, match="share an alias"
        ):
            patch.setattr(release_module, "ALIAS_DIGITS", 0)
            self.publish(spark, release)
        original_pseudonymised = release_module.pseudonymised
        monkeypatch.setattr(
            release_module,
            "pseudonymised",
            lambda *args: original_pseudonymised(*args).limit(1),
        )
        with pytest.raises(ReleaseError, match="ticket_changes has 4 records"):
            self.publish(spark, release)
        assert release.records().isEmpty() and release.aliases.read().isEmpty()
