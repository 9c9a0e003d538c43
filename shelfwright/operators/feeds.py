"""Select, validate and clean the raw rows of vendor files."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwright.fields import PRODUCT_CODE_FIELD, FIELDS, Field, Fields
from shelfwright.functions.basics import is_blank
from shelfwright.functions.cells import CellType
from shelfwright.functions.sheets import SOURCE_FILE_ID
from shelfwright.toolkit.relational import assign, join_lookup, repartition_if_needed

ROW_KEY = ("file_id", "row_no")

# A row's position before its file was split. Without these columns, ROW_KEY is the original position.
ORIGIN_KEY = ("origin_id", "origin_row_no")

# Data rows are 0-based, while sheet rows are 1-based and start with a header row.
SHEET_ROW_OFFSET = 2


@dataclass(frozen=True)
class Feed:
    """Vendor files and their rows.

    ``files`` has ``file_id``, ``file_name``, the cursor ``batches_done``, and ``problem``, the reason a file
    cannot be imported at all. ``rows`` has ``file_id``, ``row_no`` and one string column per field, where null
    means the column is missing from the file and '' is an empty cell. ``scanned_rows`` may also include rows from
    other files; it saves a join for callers that already join to the files.
    """

    files: DataFrame
    rows: DataFrame
    scanned_rows: DataFrame

    @classmethod
    def select(cls, files: DataFrame, all_rows: DataFrame) -> Self:
        """Build a feed from the given stored files and their rows in ``all_rows``."""
        files = resolve_origin_files(files)
        # File ids increase monotonically, so this lower bound lets the scan prune row groups from earlier runs.
        scanned = repartition_if_needed(
            all_rows,
            ROW_KEY,
            expr("file_id") >= files.selectExpr("min(file_id)").scalar(),
        )
        cursors = files.selectExpr(
            "file_id", "file_name", "batches_done", "CAST(NULL AS string) AS problem"
        )
        return cls(
            cursors, join_lookup(scanned, cursors, "file_id", "left_semi"), scanned
        )


def resolve_origin_files(files: DataFrame) -> DataFrame:
    """Return stored files keyed by the source file id that their rows reference.

    Splitting a file does not rewrite its rows. Its parts move between folders together and share its
    cursor, so the first part represents the whole file.
    """
    return assign(
        files.filter("is_split IS NOT TRUE AND coalesce(piece_start, 0) = 0"),
        file_id=SOURCE_FILE_ID,
    )


def require_fields(rows: DataFrame, fields: Fields) -> None:
    """Raise ``ValueError`` unless the schema has a string column for every field."""
    dtypes = dict(rows.dtypes)
    invalid_fields = [
        field.name for field in fields if dtypes.get(field.name) != "string"
    ]
    if invalid_fields:
        raise ValueError(
            f"the feed needs text columns for: {', '.join(invalid_fields)}"
        )


def valid_row_expr(fields: Fields = FIELDS) -> str:
    """Return a SQL predicate checking that a raw row has a product code and each numeric cell is blank or valid."""
    predicates = [f"NOT {is_blank(PRODUCT_CODE_FIELD.name)}"]
    for cell_type, names in _group_field_names_by_type(fields).items():
        if cell_type.is_valid:
            predicates.append(
                f"forall(array({', '.join(names)}), cell -> {_blank_or_valid_expr('cell', cell_type)})"
            )
    return f"({' AND '.join(predicates)})"


def get_valid_rows(
    rows: DataFrame, fields: Fields = FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return valid rows with ``fields`` cleaned. An invalid cell rejects its row even if its field is not selected."""
    fields_to_validate = {field.name: field for field in (*FIELDS, *fields)}
    return clean_cells(
        rows.filter(valid_row_expr(list(fields_to_validate.values()))),
        fields,
        [*ROW_KEY, *keep],
    )


def clean_cells(rows: DataFrame, fields: Fields, keep: Sequence[str]) -> DataFrame:
    """Select the ``keep`` columns, followed by the cleaned, typed value of each field.

    Fields of the same type share one ``transform``. With an expression per field, codegen would emit a single method
    too large for the JIT compiler, halving throughput. The product code is cleaned separately so that filters on
    it stay cheap.
    """
    group_exprs, value_exprs = [], {}
    for group_id, (cell_type, names) in enumerate(
        _group_field_names_by_type(
            f for f in fields if f.name != PRODUCT_CODE_FIELD.name
        ).items()
    ):
        group_exprs.append(
            f"transform(array({', '.join(names)}), cell -> {cell_type.clean('cell')}) AS _group_{group_id}"
        )
        value_exprs.update(
            {name: f"_group_{group_id}[{index}]" for index, name in enumerate(names)}
        )
    for field in fields:
        if field.name == PRODUCT_CODE_FIELD.name:
            group_exprs.append(
                f"coalesce({field.type.clean(PRODUCT_CODE_FIELD.name)}, '') AS {PRODUCT_CODE_FIELD.name}"
            )
            value_exprs[PRODUCT_CODE_FIELD.name] = PRODUCT_CODE_FIELD.name
    output_exprs = (f"{value_exprs[field.name]} AS {field.name}" for field in fields)
    return rows.selectExpr(*keep, *group_exprs).selectExpr(*keep, *output_exprs)


def get_quarantined_rows(rows: DataFrame, fields: Fields = FIELDS) -> DataFrame:
    """Return invalid raw rows, with ``problems`` listing the field, cell and reason for each validation error."""
    checks = [
        (
            PRODUCT_CODE_FIELD.name,
            f"NOT {is_blank(PRODUCT_CODE_FIELD.name)}",
            "blank_code",
        )
    ]
    checks += [
        (f.name, _blank_or_valid_expr(f.name, f.type), "bad_number")
        for f in fields
        if f.type.is_valid
    ]
    error_exprs = ", ".join(
        f"if({predicate}, NULL, named_struct('field', '{name}', 'cell', {name}, 'reason', '{reason}'))"
        for name, predicate, reason in checks
    )
    invalid_rows = rows.filter(f"NOT {valid_row_expr(fields)}")
    return invalid_rows.selectExpr(
        "*", f"array_compact(array({error_exprs})) AS problems"
    )


def get_rejected_cells(
    rows: DataFrame, files: DataFrame, fields: Fields = FIELDS
) -> DataFrame:
    """Return one row per invalid cell, with its file name and spreadsheet row number."""
    invalid_cells = get_quarantined_rows(rows, fields).selectExpr(
        "file_id", "row_no", "inline_outer(problems)"
    )
    with_file_names = join_lookup(
        invalid_cells, files.selectExpr("file_id", "file_name"), "file_id"
    )
    return with_file_names.selectExpr(
        "file_id",
        "row_no",
        "field",
        "file_name",
        f"row_no + {SHEET_ROW_OFFSET} AS sheet_row",
        "cell",
        "reason",
    )


def filter_row_range(
    rows: DataFrame, start: int | str = 0, end: int | str | None = None
) -> DataFrame:
    """Keep each file's rows with ``start <= row_no < end``. Either bound may be a number or a SQL expression."""
    from_start = rows.filter(f"row_no >= {start}")
    return from_start if end is None else from_start.filter(f"row_no < {end}")


def _blank_or_valid_expr(cell: str, cell_type: CellType) -> str:
    return f"({is_blank(cell)} OR {cell_type.is_valid(cell)})"


def _group_field_names_by_type(fields: Iterable[Field]) -> dict[CellType, list[str]]:
    names_by_type = defaultdict(list)
    for field in fields:
        names_by_type[field.type].append(field.name)
    return names_by_type
