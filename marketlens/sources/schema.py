"""Marketplace table schemas and constraints. Loads enforce them; raw rows may violate them."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
STRING = StringType()
MONEY = DecimalType(10, 2)
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()


@dataclass(frozen=True)
class Field:
    """A column definition.

    `max_length` is measured in code points. `default` is used when a feed lacks the column.
    """

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False
    parent: str | None = None
    default: object = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_fields(self) -> list[Field]:
        return [field for field in self.fields if field.required]

    @property
    def bounded_fields(self) -> list[Field]:
        return [field for field in self.fields if field.max_length]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def struct(self) -> StructType:
        """The Spark schema. All columns are nullable so invalid rows can be read and detected."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _table(name: str, key: str, *fields: Field) -> Table:
    return Table(name, (Field(key, LONG, required=True), *fields))


def _foreign_key(name: str, parent: Table) -> Field:
    return Field(name, LONG, required=True, parent=parent.name)


CITIES = _table(
    "cities",
    "city_id",
    Field("city_name", STRING, 50, required=True),
    Field("country", STRING, 10, required=True),
)
CATEGORIES = _table(
    "categories",
    "category_id",
    Field("category_name", STRING, 100, required=True),
    Field("parent_id", LONG),
)
USERS = _table(
    "users",
    "user_id",
    Field("registered_at", TIMESTAMP, required=True),
    Field("country", STRING, 10, required=True),
    _foreign_key("city_id", CITIES),
    Field("email", STRING, 100),
)
PROFILES = _table(
    "user_profiles",
    "profile_id",
    _foreign_key("user_id", USERS),
    Field("has_pet_profile", BOOLEAN, default=False),
    Field("pet_type", STRING, 50),
    Field("pet_name", STRING, 50),
    Field("updated_at", TIMESTAMP),
)
LISTINGS = _table(
    "listings",
    "listing_id",
    _foreign_key("seller_id", USERS),
    _foreign_key("category_id", CATEGORIES),
    _foreign_key("city_id", CITIES),
    Field("title", STRING, 200, required=True),
    Field("description", STRING, 1000),
    Field("price", MONEY),
    Field("created_at", TIMESTAMP, required=True),
    Field("status", STRING, 20),
    Field("view_count", LONG, default=0),
)
PROMOTIONS = _table(
    "listing_promotions",
    "promo_id",
    _foreign_key("listing_id", LISTINGS),
    Field("promo_type", STRING, 50),
    Field("amount_paid", MONEY),
    Field("purchased_at", TIMESTAMP),
)
BOOKINGS = _table(
    "view_bookings",
    "booking_id",
    _foreign_key("listing_id", LISTINGS),
    _foreign_key("buyer_id", USERS),
    Field("booking_fee", MONEY),
    Field("booked_at", TIMESTAMP),
    Field("status", STRING, 20),
)
DEALS = _table(
    "deals",
    "deal_id",
    _foreign_key("booking_id", BOOKINGS),
    Field("deal_amount", MONEY),
    Field("closed_at", TIMESTAMP),
)
DISCOUNTS = _table(
    "partner_discounts",
    "discount_id",
    _foreign_key("user_id", USERS),
    Field("partner_name", STRING, 100),
    Field("discount_code", STRING, 50),
    Field("used_at", TIMESTAMP),
)
EVENTS = _table(
    "clickstream_events",
    "event_id",
    _foreign_key("user_id", USERS),
    Field("event_type", STRING, 50, required=True),
    Field("event_ts", TIMESTAMP, required=True),
)
COMPLAINTS = _table(
    "listing_moderation_logs",
    "log_id",
    _foreign_key("listing_id", LISTINGS),
    Field("flag_reason", STRING, 50),
    Field("flagged_at", TIMESTAMP),
    Field("resolved", BOOLEAN, default=False),
)

# Warehouse tables in dependency order, parents before children.
WAREHOUSE_TABLES = (
    CITIES,
    CATEGORIES,
    USERS,
    PROFILES,
    LISTINGS,
    PROMOTIONS,
    BOOKINGS,
    DEALS,
    DISCOUNTS,
    EVENTS,
    COMPLAINTS,
)

# Listing versions sent by external tools. `price` and `created_at` are unparsed strings.
IMPORTS = _table(
    "listing_imports",
    "import_id",
    Field("sent_at", TIMESTAMP, required=True),
    Field("listing_id", LONG),
    Field("seller_id", LONG),
    Field("category_id", LONG),
    Field("city_id", LONG),
    Field("title", STRING),
    Field("description", STRING),
    Field("price", STRING),
    Field("created_at", STRING),
    Field("status", STRING),
)

# Auxiliary tables that enrich complaints, bookings and listings.
RESOLUTIONS = _table(
    "moderation_resolutions",
    "resolution_id",
    Field("log_id", LONG, required=True),
    Field("resolved_at", TIMESTAMP),
)
STATUS_CHANGES = _table(
    "booking_status_changes",
    "change_id",
    Field("booking_id", LONG, required=True),
    Field("status", STRING, required=True),
    Field("status_changed_at", TIMESTAMP, required=True),
)
TRIALS = _table(
    "promotion_trials",
    "trial_id",
    Field("listing_id", LONG, required=True),
    Field("assigned_at", TIMESTAMP, required=True),
    Field("treated", BOOLEAN, required=True),
)

TABLES = {
    table.name: table
    for table in (*WAREHOUSE_TABLES, IMPORTS, RESOLUTIONS, STATUS_CHANGES, TRIALS)
}
