"""Build directory contacts from flat staff rows or from nested HR profiles.

An employee's *standard* contact is visible to everyone. The *executive* contact adds private details and
is retained after employment ends. Both builders return the same columns, which ``document`` maps to the
directory's document schema.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.text import full_name, is_non_empty
from feedyard.functions.times import parse_lenient_date
from feedyard.operators.lookup import semi_join
from feedyard.operators.reshape import collect_numbered_columns, parse_json_column
from feedyard.plans.hr.profiles import is_active
from feedyard.settings import LOCATION_TYPE
from feedyard.sources.feeds import FAMILY_SLOTS
from feedyard.sources.store import Store

# The tag that links a contact to an employee. Its value is the profile id plus the contact's suffix.
GUID_TAG = "GUID"
STANDARD_SUFFIX = "-Standard"
EXECUTIVE_SUFFIX = "-Exec"

PROFILE_ENTRY_KEY = ("page_id", "entry_no")
FAMILY_COLUMNS = {"person": "name_{}", "type": "family_relation_{}"}


@dataclass(frozen=True)
class DirectoryConfig:
    """Company directory settings. Contacts whose id contains ``protected_marker`` are never deleted."""

    company: str = "Example Haulage"
    standard_group: str = "contactGroups/standard"
    executive_group: str = "contactGroups/executive"
    protected_marker: str = "999-999-999"


DEFAULT_DIRECTORY_CONFIG = DirectoryConfig()


def fan_out_by_status(employees: DataFrame, active: Column) -> DataFrame:
    """Explode employees into contacts with ``executive`` and ``guid``: two if ``active``, one if not, none if null."""
    executive_flags = F.when(active, F.lit([False, True])).when(~active, F.lit([True]))
    suffix = F.when(F.col("executive"), EXECUTIVE_SUFFIX).otherwise(STANDARD_SUFFIX)
    contacts = employees.dropna(subset="id").withColumn(
        "executive", F.explode(executive_flags)
    )
    return contacts.withColumn("guid", F.concat("id", suffix))


def with_family(staff: DataFrame) -> DataFrame:
    """Add each staff row's parsed ``family``, or ``bad_text`` if the input is not a valid JSON array of people."""
    return parse_json_column(staff, "family_info", ["person", "type"], "family")


def with_relations(profiles: DataFrame) -> DataFrame:
    """Collect each profile's family slots that have a name into a ``relations`` array."""
    return collect_numbered_columns(profiles, FAMILY_SLOTS, FAMILY_COLUMNS, "relations")


def get_group_ids_by_type(groups: DataFrame, type_id: str = LOCATION_TYPE) -> DataFrame:
    """Return the ids of the HR groups of the given type."""
    return groups.where(F.col("links.group_type") == type_id).select("id")


def with_work_locations(profiles: DataFrame, location_ids: DataFrame) -> DataFrame:
    """Add each profile's work location names as ``locations``, in source order, and the last one as ``location``."""
    links = profiles.select(
        *PROFILE_ENTRY_KEY, F.posexplode("links.groups").alias("place", "link")
    )
    location_links = semi_join(
        links.select(*PROFILE_ENTRY_KEY, "place", "link.*"), location_ids, ["id"]
    )
    names = F.sort_array(F.collect_list(F.struct("place", "name")))["name"]
    locations = location_links.groupBy(*PROFILE_ENTRY_KEY).agg(names.alias("locations"))
    return profiles.join(locations, list(PROFILE_ENTRY_KEY), "left").withColumns(
        {
            "locations": F.coalesce("locations", F.array()),
            "location": F.try_element_at("locations", F.lit(-1)),
        }
    )


def build_contacts_from_rows(
    staff: DataFrame, directory: DirectoryConfig = DEFAULT_DIRECTORY_CONFIG
) -> DataFrame:
    """Build the desired contacts from the flat staff export, omitting unset values."""
    executive = F.col("executive")
    location = F.col("group_name")
    company = F.when(is_non_empty(location), directory.company)
    organization = _named_struct(
        name=company, title=F.col("job_title"), department=location
    )
    address = _address_struct(
        "city", "streetaddress", "postalcode", "countrycode", "region"
    )
    return fan_out_by_status(with_family(staff), F.col("active_employee")).select(
        F.struct("row_no", "executive").alias("position"),
        "guid",
        F.col("first_name").alias("given_name"),
        F.col("last_name").alias("family_name"),
        F.col("full_name").alias("display_name"),
        F.when(company.isNotNull(), organization).alias("organization"),
        _membership_struct(directory),
        F.array(
            _tag_struct("work_location", location), _tag_struct(GUID_TAG, F.col("guid"))
        ).alias("tags"),
        _email_array(with_work_email=is_non_empty(F.col("email"))),
        _phone_array(with_mobile=is_non_empty(F.col("mobile_phone"))),
        F.when(executive, F.col("dob")).alias("birthday"),
        F.when(executive & is_non_empty(F.col("streetaddress")), address).alias(
            "address"
        ),
        F.when(executive, F.col("family")).alias("relations"),
    )


def build_contacts_from_profiles(
    profiles: DataFrame,
    groups: DataFrame,
    directory: DirectoryConfig = DEFAULT_DIRECTORY_CONFIG,
) -> DataFrame:
    """Build the desired contacts from nested HR profiles.

    Former staff get no mobile number, because company phones are reassigned to new hires.
    """
    executive = F.col("executive")
    active = is_active(F.col("user_status"))
    given_name = F.when(
        is_non_empty(F.col("preferred_name")), F.col("preferred_name")
    ).otherwise(F.col("first_name"))
    organization = F.struct(
        F.lit(directory.company).alias("name"), "job_title.title", "location"
    )
    location_tags = F.transform(
        "locations", lambda name: _tag_struct("Work Location", name)
    )
    address = _address_struct(
        "home.city", "home.address1", "home.zip", "home.country_id", "home.state_id"
    )
    enriched = with_work_locations(
        with_relations(profiles), get_group_ids_by_type(groups)
    )
    return fan_out_by_status(enriched, active).select(
        F.struct(*PROFILE_ENTRY_KEY, "executive").alias("position"),
        "guid",
        given_name.alias("given_name"),
        F.col("last_name").alias("family_name"),
        full_name(given_name, F.col("last_name")).alias("display_name"),
        organization.alias("organization"),
        _membership_struct(directory),
        F.concat(location_tags, F.array(_tag_struct(GUID_TAG, F.col("guid")))).alias(
            "tags"
        ),
        _email_array(with_work_email=F.lit(True)),
        _phone_array(with_mobile=active),
        F.when(executive, parse_lenient_date(F.col("dob"))).alias("birthday"),
        F.when(executive, address).alias("address"),
        F.when(executive, F.col("relations")).alias("relations"),
    )


def document() -> Column:
    """Map a contact row to a nested struct that follows the directory's document schema and field names."""

    def array_if_not_null(value: Column, entry: Column) -> Column:
        return F.when(value.isNotNull(), F.array(entry))

    def with_primary_flag(phone: Column) -> Column:
        return phone.withField(
            "metadata",
            F.when(phone["type"] == "mobile", _named_struct(primary=F.lit(True))),
        )

    dob = F.col("birthday")
    address = F.col("address")
    organization = F.col("organization")
    name = _named_struct(
        givenName=F.col("given_name"),
        familyName=F.col("family_name"),
        displayName=F.col("display_name"),
    )
    home_address = _named_struct(
        type=F.lit("Home"),
        city=address["city"],
        streetAddress=address["street_address"],
        postalCode=address["postal_code"],
        countryCode=address["country_code"],
        region=address["region"],
    )
    return _named_struct(
        names=F.array(name),
        emailAddresses=F.col("emails"),
        organizations=array_if_not_null(organization, organization),
        phoneNumbers=F.transform("phones", with_primary_flag),
        memberships=F.array(
            _named_struct(
                contactGroupMembership=_named_struct(
                    contactGroupResourceName=F.col("membership")
                )
            )
        ),
        userDefined=F.col("tags"),
        birthdays=array_if_not_null(
            dob,
            _named_struct(
                date=_named_struct(year=F.year(dob), month=F.month(dob), day=F.day(dob))
            ),
        ),
        addresses=array_if_not_null(address, home_address),
        relations=F.col("relations"),
    )


def write_documents(contacts: DataFrame, output: Store) -> None:
    """Overwrite the ``documents`` table with the contacts, one JSON document per line."""
    output.table("documents", "json").replace(
        contacts.select(document().alias("contact")).select("contact.*")
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _tag_struct(key: str, value: Column) -> Column:
    return _named_struct(key=F.lit(key), value=value)


def _address_struct(*columns: str) -> Column:
    fields = ("city", "street_address", "postal_code", "country_code", "region")
    return F.struct(
        *[
            F.col(column).alias(field)
            for column, field in zip(columns, fields, strict=True)
        ]
    )


def _membership_struct(directory: DirectoryConfig) -> Column:
    group = F.when(F.col("executive"), directory.executive_group).otherwise(
        directory.standard_group
    )
    return group.alias("membership")


def _email_array(with_work_email: Column) -> Column:
    entries = [
        _optional_entry("primary", "email", with_work_email),
        _optional_entry(
            "personal",
            "personal_email",
            F.col("executive") & is_non_empty(F.col("personal_email")),
        ),
    ]
    return F.array_compact(F.array(*entries)).alias("emails")


def _phone_array(with_mobile: Column) -> Column:
    entries = [
        _optional_entry("mobile", "mobile_phone", with_mobile),
        _optional_entry(
            "Office", "office_direct_dial", is_non_empty(F.col("office_direct_dial"))
        ),
        _optional_entry(
            "home", "home_phone", F.col("executive") & is_non_empty(F.col("home_phone"))
        ),
    ]
    return F.array_compact(F.array(*entries)).alias("phones")


def _optional_entry(entry_type: str, column: str, condition: Column) -> Column:
    return F.when(condition, _named_struct(type=F.lit(entry_type), value=F.col(column)))
