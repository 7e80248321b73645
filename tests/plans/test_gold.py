"""Tests for gold report edge cases that are unlikely to appear in the extracts."""

import json

from sluicebox.plans.gold import categories, editors, pages
from tests.compare import rows
from tests.events import at, event, valid


def make_move_event(event_id, hour, title, target, **overrides):
    extra = json.dumps({"log_type": "move", "target": target})
    return event(
        event_id, at(hour), type="log", title=title, _extra_fields=extra, **overrides
    )


def make_categorize_event(event_id, hour, category, member, action="added"):
    extra = json.dumps({"member": member, "action": action})
    return event(
        event_id, at(hour), type="categorize", title=category, _extra_fields=extra
    )


def test_revert_requires_different_non_null_user_within_one_day(spark):
    revert_fields = {"length_old": 120, "length_new": 100}
    events = [
        event("1", at(0, day=1)),
        event("2", at(0, day=2), user="Bob", **revert_fields),
        event("3", at(0, 0, 0.001, day=3)),
        event("4", at(1, day=3), **revert_fields),
        event("5", at(2, day=3), user=None),
    ]
    reverts = pages.edit_reverts(valid(spark, events))
    assert rows(reverts, "_event_id", "revert_user", "seconds_to_revert") == [
        ("1", "Bob", 86400)
    ]


def test_edit_war_ends_after_gap_longer_than_one_day(spark):
    times = [
        at(0, day=1),
        *(at(1, day=day) for day in (1, 2, 3)),
        at(1, 1, day=4),
        at(2, day=4),
    ]
    revert_fields = {"user": "Bob", "length_old": 120, "length_new": 100}
    events = [
        event(f"{n}", ts, **(revert_fields if n % 2 else {}))
        for n, ts in enumerate(times)
    ]
    wars = pages.edit_wars(valid(spark, events))
    assert rows(wars) == [("aawiki", "Alpha", at(1, day=1), at(1, day=3), 3)]


def test_move_chains_resolve_chronologically_within_each_wiki(spark):
    events = [
        make_move_event("0", 0, "Bé", "Earlier"),
        make_move_event("1", 1, "A", "Bé"),
        make_move_event("2", 2, "Bé", "A"),
        make_move_event("3", 3, "A", "A"),
        make_move_event("4", 3, "A", "C"),
        make_move_event("5", 5, "C", "Elsewhere", wiki="bbwiki"),
        make_move_event("6", 6, "C", 7),
    ]
    assert rows(
        pages.resolve_moves(valid(spark, events)), "_event_id", "final_title", "hops"
    ) == [
        ("0", "Earlier", 1),
        ("1", "C", 4),
        ("2", "C", 3),
        ("3", "C", 2),
        ("4", "C", 1),
        ("5", "Elsewhere", 1),
    ]


def test_category_membership_uses_latest_action_and_allows_cycles(spark):
    a, b = "Category:A", "Category:B"
    events = [
        make_categorize_event("1", 1, a, b),
        make_categorize_event("2", 1, b, a),
        make_categorize_event("3", 1, a, "Page"),
        make_categorize_event("4", 1, a, "Page", "removed"),
        make_categorize_event("5", 2, a, "Page", "ADDED"),
        make_categorize_event("6", 2, b, "Never there", "removed"),
    ]
    members = categories.category_members(valid(spark, events))
    assert rows(members, "category", "member") == [(a, b), (b, a)]
    ancestors = rows(
        categories.category_ancestors(members), "category", "ancestor", "depth"
    )
    assert ancestors == [(a, a, 2), (a, b, 1), (b, a, 1), (b, b, 2)]


def test_coediting_groups_ignore_bots_name_collisions_and_cross_wiki_titles(spark):
    edits = [
        ("Ann", "P"),
        ("Bob", "P"),
        ("Bob", "Q"),
        ("Cy\x00", "Q"),
        ("P", "Ann"),
        ("", "R"),
    ]
    events = [
        event(f"{n}", user=user, title=title) for n, (user, title) in enumerate(edits)
    ]
    events += [
        event(f"bot {title}", user="Bot", bot=None, title=title) for title in "PR"
    ]
    events.append(event("abroad", user="Dee", title="P", wiki="bbwiki"))
    groups = editors.coediting_groups(valid(spark, events))
    assert rows(groups, "user", "group_label", "group_size") == [
        ("", "", 1),
        ("Ann", "Ann", 3),
        ("Bob", "Ann", 3),
        ("Cy\x00", "Ann", 3),
        ("Dee", "Dee", 1),
        ("P", "P", 1),
    ]


def test_rolling_editors_counts_distinct_users_over_seven_days(spark):
    user_days = [("Ann", 1), ("Ann", 2), ("Bob", 8), ("Bob", 9)]
    events = [
        event(f"{user}{day}", at(0, day=day), user=user) for user, day in user_days
    ]
    counts = rows(editors.rolling_editors(valid(spark, events)))
    assert [(row[1].day, *row[2:]) for row in counts] == [
        (1, 1, 1, 1),
        (2, 1, 1, 0),
        (8, 1, 2, 1),
        (9, 1, 1, 0),
    ]
