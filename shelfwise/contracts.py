"""Table contracts: schema, key, text widths, id patterns and references.

The contracts describe the lending tables as they are stored. Nothing in
storage enforces them; the integrity checks in ``shelfwise.operators.integrity``
read these definitions and report the rows that break them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableContract:
    name: str
    schema: T.StructType
    key: str
    #: declared widths in characters; columns without a width are absent
    widths: dict[str, int] = field(default_factory=dict)
    #: columns that exist only in the extract files, not in the normalised table
    file_only: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def table_columns(self) -> list[str]:
        """Columns of the normalised table (file-only columns dropped)."""
        return [c for c in self.columns if c not in self.file_only]


_TYPES = {"string": T.StringType(), "date": T.DateType(), "bigint": T.LongType(), "int": T.IntegerType(),
          "timestamp": T.TimestampType(), "decimal(6,2)": T.DecimalType(6, 2), "decimal(8,2)": T.DecimalType(8, 2)}


def _schema(ddl: str) -> T.StructType:
    """Schema from ``"name type, name type"`` (no session needed)."""
    fields = []
    for part in ddl.replace("decimal(6,2)", "decimal(6;2)").replace("decimal(8,2)", "decimal(8;2)").split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.replace(";", ",")], True))
    return T.StructType(fields)


BOOKS = TableContract(
    "books",
    _schema("isbn string, book_title string, category string, rental_price decimal(6,2), "
            "status string, author string, publisher string"),
    key="isbn",
    widths={"isbn": 17, "book_title": 80, "category": 20, "status": 3, "author": 50, "publisher": 50},
)

EMPLOYEES = TableContract(
    "employees",
    _schema("emp_id string, emp_name string, position string, salary decimal(8,2), branch_id string"),
    key="emp_id",
    widths={"emp_id": 10, "emp_name": 50, "position": 20, "branch_id": 4},
)

BRANCH = TableContract(
    "branch",
    _schema("branch_id string, manager_id string, branch_address string, contact_no string"),
    key="branch_id",
    widths={"branch_id": 4, "manager_id": 10, "branch_address": 100, "contact_no": 10},
)

MEMBERS = TableContract(
    "members",
    _schema("member_id string, member_name string, member_address string, reg_date date"),
    key="member_id",
    widths={"member_id": 10, "member_name": 50, "member_address": 100},
)

ISSUED_STATUS = TableContract(
    "issued_status",
    _schema("issued_id string, issued_member_id string, issued_book_name string, issued_date date, "
            "issued_book_isbn string, issued_emp_id string"),
    key="issued_id",
    widths={"issued_id": 14, "issued_member_id": 10, "issued_book_isbn": 17, "issued_emp_id": 10},
    file_only=("issued_book_name",),
)

RETURN_STATUS = TableContract(
    "return_status",
    _schema("return_id string, issued_id string, return_book_name string, return_date date, "
            "return_book_isbn string"),
    key="return_id",
    widths={"return_id": 14, "issued_id": 14, "return_book_isbn": 17},
    file_only=("return_book_name",),
)

LOAN_EVENTS_SCHEMA = _schema(
    "seq bigint, event_ts timestamp, kind string, request_id string, isbn string, "
    "member_id string, emp_id string, issued_id string")

EXTRACT_LINES_SCHEMA = _schema("line_id bigint, file_name string, line_no int, line string")

#: The six lending tables in load order (staff and branches refer to each
#: other, so both are loaded before either is checked).
LENDING_TABLES: dict[str, TableContract] = {
    c.name: c for c in (EMPLOYEES, BRANCH, BOOKS, MEMBERS, ISSUED_STATUS, RETURN_STATUS)
}

#: Identifier patterns: (table, column, prefix, digits). Prefixes are
#: case-sensitive and the whole value must match.
ID_PATTERNS: list[tuple[str, str, str, int]] = [
    ("employees", "emp_id", "E", 9),
    ("branch", "manager_id", "E", 9),
    ("issued_status", "issued_emp_id", "E", 9),
    ("branch", "branch_id", "B", 3),
    ("employees", "branch_id", "B", 3),
    ("members", "member_id", "C", 9),
    ("issued_status", "issued_member_id", "C", 9),
    ("issued_status", "issued_id", "IS", 12),
    ("return_status", "issued_id", "IS", 12),
    ("return_status", "return_id", "RS", 12),
]

#: Declared references: (child table, child column, parent table, parent key,
#: action on parent delete). 'set_null' clears the child, 'restrict' refuses.
FOREIGN_KEYS: list[tuple[str, str, str, str, str]] = [
    ("issued_status", "issued_member_id", "members", "member_id", "set_null"),
    ("issued_status", "issued_book_isbn", "books", "isbn", "set_null"),
    ("issued_status", "issued_emp_id", "employees", "emp_id", "set_null"),
    ("return_status", "return_book_isbn", "books", "isbn", "set_null"),
    ("return_status", "issued_id", "issued_status", "issued_id", "restrict"),
    ("branch", "manager_id", "employees", "emp_id", "set_null"),
    ("employees", "branch_id", "branch", "branch_id", "restrict"),
]

#: Allowed availability values of ``books.status``: available, on loan.
STATUS_VALUES = ["yes", "no"]
