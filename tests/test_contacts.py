"""Tests for contact documents, request bodies and person matching. All people in these tests are fictional."""

import json
import math
import random
import re
import string
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest
from feedyard.operators.reshape import explode_page_records
from feedyard.plans.contacts import matching, queries
from feedyard.plans.contacts.documents import build_contacts_from_rows, write_documents
from feedyard.plans.contacts.matching import match_untagged_contacts
from feedyard.plans.contacts.sync import (
    FIELD_MASK,
    REQUEST_SIZE_LIMITS,
    sync_contacts_from_profiles,
    sync_contacts_from_rows,
)
from feedyard.session import materialize
from feedyard.sources.feeds import (
    API_PAGES_SCHEMA,
    STAFF_ROWS_SCHEMA,
    TYPED_CONTACTS_SCHEMA,
    read_feed,
)
from tests.support import (
    sort_records,
    read_feed_records,
    final_plan,
    create_df,
    rows,
    sample_dir,
)


def make_contact(resource_name, *guids, name=None, key="GUID"):
    tags = [{"key": key, "value": guid} for guid in guids]
    return {
        "resource_name": resource_name,
        "etag": f"etag of {resource_name}",
        "display_name": name,
        "user_defined": tags,
    }


def read_written_records(store, table_name):
    """Read a table's JSON Lines records without Spark."""
    directories = [
        Path(location.removeprefix("file:"))
        for location in store.table(table_name).snapshot().locations
    ]
    part_files = [
        part_file for directory in directories for part_file in directory.glob("part-*")
    ]
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def read_request_bodies(store, action):
    return [
        json.loads(request["body"])
        for request in read_written_records(store, "requests")
        if request["action"] == action
    ]


def test_executive_document_matches_directory_schema(spark, store):
    employee = {
        "row_no": 1,
        "id": "p1",
        "active_employee": False,
        "first_name": "Ada",
        "last_name": "Orr",
        "full_name": "Ada Orr",
        "email": "",
        "personal_email": "ada@post.example",
        "group_name": "North Yard",
        "mobile_phone": "555-0100",
        "home_phone": "555-0101",
        "dob": date(1990, 2, 3),
        "streetaddress": "1 Lane",
        "family_info": '[{"person": "Bo", "type": "Child"}]',
    }
    write_documents(
        build_contacts_from_rows(create_df(spark, STAFF_ROWS_SCHEMA, [employee])), store
    )
    assert read_written_records(store, "documents") == [
        {
            "names": [
                {"givenName": "Ada", "familyName": "Orr", "displayName": "Ada Orr"}
            ],
            "emailAddresses": [{"type": "personal", "value": "ada@post.example"}],
            "organizations": [{"name": "Example Haulage", "department": "North Yard"}],
            "phoneNumbers": [
                {"type": "mobile", "value": "555-0100", "metadata": {"primary": True}},
                {"type": "home", "value": "555-0101"},
            ],
            "memberships": [
                {
                    "contactGroupMembership": {
                        "contactGroupResourceName": "contactGroups/executive"
                    }
                }
            ],
            "userDefined": [
                {"key": "work_location", "value": "North Yard"},
                {"key": "GUID", "value": "p1-Exec"},
            ],
            "birthdays": [{"date": {"year": 1990, "month": 2, "day": 3}}],
            "addresses": [{"type": "Home", "streetAddress": "1 Lane"}],
            "relations": [{"person": "Bo", "type": "Child"}],
        }
    ]


def test_request_bodies_respect_size_limits_and_are_overwritten_on_rerun(spark, store):
    staff = [
        {"row_no": n, "id": f"p{n}", "active_employee": n < 201} for n in range(702)
    ]
    existing_contacts = [make_contact(f"c{n}", f"p{n}-Standard") for n in range(702)]
    pages_df = create_df(
        spark, API_PAGES_SCHEMA, [{"page_id": 1, "connections": existing_contacts}]
    )
    sync_contacts_from_rows(create_df(spark, STAFF_ROWS_SCHEMA, staff), pages_df, store)

    deletes, updates, creates = (
        read_request_bodies(store, action) for action in REQUEST_SIZE_LIMITS
    )
    assert sorted(len(body["resourceNames"]) for body in deletes) == [1, 500]
    assert sorted(len(body["contacts"]) for body in updates) == [2, 199]
    assert sorted(len(body["contacts"]) for body in creates) == [102, 200, 200, 200]
    assert {(body["updateMask"], body["readMask"]) for body in updates} == {
        (FIELD_MASK, FIELD_MASK)
    }
    assert {(body.get("updateMask"), body["readMask"]) for body in creates} == {
        (None, FIELD_MASK)
    }
    for name, person in updates[0]["contacts"].items():
        assert (person["resourceName"], person["etag"]) == (name, f"etag of {name}")
    bodies_by_request_no = {
        request["request_no"]: request["body"]
        for request in read_written_records(store, "requests")
    }
    assert sorted(bodies_by_request_no) == list(range(1, 9))
    for change in read_written_records(store, "changes"):
        assert (
            json.dumps(change.get("resource_name") or change["guid"])
            in bodies_by_request_no[change["request_no"]]
        )

    sync_contacts_from_rows(
        create_df(spark, STAFF_ROWS_SCHEMA, staff[:1]), pages_df.limit(0), store
    )
    assert [change["action"] for change in read_written_records(store, "changes")] == [
        "create",
        "create",
    ]
    assert [
        request["action"] for request in read_written_records(store, "requests")
    ] == ["create"]


def test_inactive_employee_retains_executive_and_protected_contacts(spark, store):
    group_links = [
        {"id": "g2", "name": "South"},
        {"id": "team", "name": "Crew"},
        {"id": "g1", "name": "North"},
    ]
    page = {
        "page_id": 1,
        "profiles": [
            {
                "id": "p",
                "user_status": "inactive",
                "mobile_phone": "555-0100",
                "links": {"groups": group_links},
            },
            {"id": "999-999-999", "user_status": "inactive"},
        ],
        "hr_groups": [
            {"id": group, "links": {"group_type": "gt-location"}}
            for group in ("g1", "g2", "g2")
        ],
        "connections": [
            make_contact("standard", "p-Standard"),
            make_contact("executive", "p-Exec"),
            make_contact("shadowed", "p-Exec"),
            make_contact("bare", "p"),
            make_contact("stranger", "q-Standard"),
            make_contact("protected", "999-999-999-Standard"),
        ],
    }
    pages_df = create_df(spark, API_PAGES_SCHEMA, [page])
    changes = rows(
        sync_contacts_from_profiles(pages_df, pages_df, pages_df, store),
        "action",
        "resource_name",
    )
    assert changes == [
        ("create", None),
        ("delete", "bare"),
        ("delete", "standard"),
        ("update", "executive"),
    ]

    (body,) = read_request_bodies(store, "update")
    person = body["contacts"]["executive"]
    assert [tag["value"] for tag in person["userDefined"]] == [
        "South",
        "North",
        "p-Exec",
    ]
    assert (person["organizations"], person["phoneNumbers"]) == (
        [{"name": "Example Haulage", "location": "North"}],
        [],
    )


def test_identity_clusters_match_reference_connected_components(spark, awkward_feeds):
    identifiers_by_member = defaultdict(set)
    for row in read_feed_records(awkward_feeds, "staff_rows"):
        if row["id"] is not None:
            identifiers_by_member[f"staff:{row['id']}"] |= {
                row["id"],
                row["email"],
                row["personal_email"],
            }
    for row in read_feed_records(awkward_feeds, "fleet_registry"):
        if row["entity"] == "User":
            identifiers_by_member[f"user:{row['id']}"] |= {
                row["employee_no"],
                row["name"],
            }
    for row in (
        row
        for page in read_feed_records(awkward_feeds, "api_pages")
        for row in page["connections"] or []
    ):
        guids = [
            tag["value"] or ""
            for tag in row["user_defined"] or []
            if tag["key"] == "GUID"
        ]
        identifiers_by_member[f"contact:{row['resource_name']}"] |= {
            re.sub(r"-(Standard|Exec)\Z", "", guid) for guid in guids
        }

    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    members_by_identifier = defaultdict(set)
    for member, identifiers in identifiers_by_member.items():
        for identifier in {
            (text or "").strip(" ").translate(ascii_lower) for text in identifiers
        } - {""}:
            members_by_identifier[identifier].add(member)
    clusters = {member: {member} for member in identifiers_by_member}
    for members in members_by_identifier.values():
        merged = set().union(*(clusters[member] for member in members))
        clusters.update(dict.fromkeys(merged, merged))

    expected = sort_records(
        (member, min(cluster), len(cluster)) for member, cluster in clusters.items()
    )
    assert rows(queries.person_identity_clusters(spark, awkward_feeds)) == expected


def collect_matches(spark, contacts, staff_names):
    staff = [
        {"row_no": n, "id": f"p{n}", "full_name": name}
        for n, name in enumerate(staff_names)
    ]
    contacts_df = explode_page_records(
        create_df(spark, API_PAGES_SCHEMA, [{"page_id": 1, "connections": contacts}]),
        "connections",
    )
    matches_df = match_untagged_contacts(
        contacts_df, create_df(spark, STAFF_ROWS_SCHEMA, staff)
    )
    return {
        name: rest
        for name, *rest in rows(matches_df, "resource_name", "finding", "profile_id")
    }


def test_held_out_tags_are_recovered_using_name_formats_learned_from_tagged_contacts(
    spark,
):
    rng = random.Random(0)

    def random_name():
        return "".join(rng.choices(string.ascii_lowercase, k=6)).title()

    surnames = [random_name() for _ in range(500)]
    people = [(random_name(), rng.choice(surnames)) for _ in range(400)]
    name_formats = ["{0} {1}", "{1}, {0}", "{0} Q. {1}", "{0[0]}. {1}"]
    display_names = [
        rng.choice(name_formats).format(*person).replace("e", rng.choice("eÉ"))
        for person in people
    ]
    tagged = [
        make_contact(f"c{n}", f"p{n}-Exec", name=display_names[n]) for n in range(300)
    ]
    held_out = [make_contact(f"c{n}", name=display_names[n]) for n in range(300, 400)]
    non_employees = [
        make_contact(f"x{n}", name=f"{random_name()} {rng.choice(surnames)}")
        for n in range(100)
    ]

    matches = collect_matches(
        spark,
        tagged + held_out + non_employees,
        [" ".join(person) for person in people],
    )
    proposed = {
        name: profile_id
        for name, (finding, profile_id) in matches.items()
        if finding == "proposed"
    }
    correct_count = sum(
        profile_id == name.replace("c", "p") for name, profile_id in proposed.items()
    )
    assert len(matches) == 200
    assert correct_count >= 90 and correct_count >= 0.95 * len(proposed)


def test_all_learned_stop_words_are_removed_from_names_regardless_of_count(spark):
    names = ["Ada Orr", "Ben Pike", "Cy Quill", "Di Rowe", "Lee Lee"]
    stop_words = [
        "x" + "".join(string.ascii_lowercase[int(digit)] for digit in f"{n:04}")
        for n in range(1_100)
    ]
    display_names = [
        (n, f"{name} {word}") for n, name in enumerate(names) for word in stop_words
    ]
    tagged = [make_contact(name, f"p{n}-Exec", name=name) for n, name in display_names]
    untagged = [
        make_contact(word, name=f"{names[n % 5]} {word}")
        for n, word in enumerate(stop_words)
    ]
    expected = {word: ["proposed", f"p{n % 5}"] for n, word in enumerate(stop_words)}
    assert collect_matches(spark, tagged + untagged, names) == expected


def test_duplicate_name_is_ambiguous_unless_resolved_by_miskeyed_tag(spark):
    contacts = [
        make_contact("shared", name="Ada Orr"),
        make_contact("miskeyed", "p1-Exec", name="Ada Orr", key="guid"),
        make_contact("null tag", None, name="-"),
        make_contact("nameless"),
        make_contact("relisted"),
        make_contact("relisted", "p0-Exec"),
    ]
    assert collect_matches(spark, contacts, ["Ada Orr", "Ada Orr", "-", None]) == {
        "shared": ["ambiguous", None],
        "miskeyed": ["proposed", "p1"],
        "null tag": ["no_match", None],
        "nameless": ["no_match", None],
    }


def test_hand_typed_sample_contacts_are_matched_when_their_tags_are_held_out(spark):
    data_dir = sample_dir("sf0.01")
    contacts = read_feed_records(data_dir, "typed_contacts")
    staff_df = read_feed(spark, data_dir, "staff_rows")
    resource_names = sorted({contact["resource_name"] for contact in contacts})
    held_out = set(resource_names[::3])
    employee_ids = {key for (key,) in rows(staff_df, "id")}
    ground_truth = {}
    for contact in (
        contact for contact in contacts if contact["resource_name"] in held_out
    ):
        for tag in contact.pop("user_defined") or []:
            if (
                tag["key"] == "GUID"
                and (profile_id := (tag["value"] or "").rpartition("-")[0])
                in employee_ids
            ):
                ground_truth[contact["resource_name"]] = profile_id

    matches_df = match_untagged_contacts(
        create_df(spark, TYPED_CONTACTS_SCHEMA, contacts),
        staff_df,
        order=["contact_no"],
    )
    proposed = rows(
        matches_df.where("finding = 'proposed'"), "resource_name", "profile_id"
    )
    is_correct = [
        ground_truth[name] == profile_id
        for name, profile_id in proposed
        if name in ground_truth
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and sum(is_correct) >= 0.75 * len(
        ground_truth
    )


@pytest.fixture
def matching_steps(spark, monkeypatch):
    """Return each intermediate DataFrame materialized while matching the sample contacts, followed by the result."""
    steps = []

    def materialize_spy(df, *args):
        steps.append(df)
        return materialize(df)

    monkeypatch.setattr(matching, "materialize", materialize_spy)
    steps.append(queries.typed_contact_matching(spark, sample_dir("sf0.001")))
    return steps


def test_matching_does_not_broadcast_tables_that_scale_with_staff_or_contacts(
    matching_steps,
):
    plans = re.sub(r"#\d+L?", "", "".join(map(final_plan, matching_steps)))
    stop_word_join = ("word", "LeftSemi")
    confidence_join = ("form", "LeftOuter")
    assert re.search(r"SortMergeJoin \[(form, key|key, form)\]", plans)
    assert set(re.findall(r"BroadcastHashJoin \[(.*?)\], \[.*?\], (\w+)", plans)) <= {
        stop_word_join,
        confidence_join,
    }


def test_name_keys_are_shuffled_exploded_and_without_text_columns(
    matching_steps, capsys
):
    for step in matching_steps:
        step.explain("formatted")
    plans = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    shuffle_inputs = [
        set(names.split(", "))
        for names in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans)
    ]
    key_shuffle_columns = set().union(
        *(
            columns
            for columns in shuffle_inputs
            if columns & {"key", "keys", "own_keys"}
        )
    )
    assert "key" in key_shuffle_columns
    assert not key_shuffle_columns & {
        "resource_name",
        "display_name",
        "profile_id",
        "full_name",
        "keys",
        "own_keys",
    }


def test_same_name_employee_counts_as_collision_but_true_match_does_not(spark):
    names = ["Ada Orr", "Ada Orr", "Ben Pike", "Cy Quill"]
    staff = [
        {"row_no": n, "id": f"p{n}", "full_name": name} for n, name in enumerate(names)
    ]
    contacts = [
        *(make_contact(f"c{n}", f"p{n}-Exec", name=names[n]) for n in range(3)),
        make_contact(None, name="Cy Quill"),
    ]
    contacts_df = explode_page_records(
        create_df(spark, API_PAGES_SCHEMA, [{"page_id": 1, "connections": contacts}]),
        "connections",
    )
    (result,) = match_untagged_contacts(
        contacts_df, create_df(spark, STAFF_ROWS_SCHEMA, staff)
    ).collect()
    assert (
        result.resource_name,
        result.profile_id,
        result.full_name,
        result.evidence,
    ) == (None, "p3", "Cy Quill", "exact")
    # Three true matches and two collisions give a collision rate of 3/4 and a prior of 4/7 with weight 7.
    assert result.confidence == pytest.approx((1 - 3 / 4 + 4) / (1 + 7))
