"""Access to the catalog tables, with queries and company settings shared across jobs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfwright.functions.basics import bigint, literal
from shelfwright.operators.feeds import ROW_KEY, Feed
from shelfwright.operators.sweep import validate_stale_policy
from shelfwright.schemas import ID_HOLDERS, SCHEMAS
from shelfwright.sources.snapshot import Snapshot
from shelfwright.toolkit.relational import aggregate, empty_table, repartition_if_needed


@dataclass(frozen=True)
class Company:
    """Settings of the company that a job runs for."""

    company_id: int | None = None
    currency: str | None = None
    stale_policy: str = "archive"
    logo: bytes | None = None

    def policy(self, requested_policy: str) -> str:
        """Resolve and validate a stale policy. The value 'company' resolves to this company's configured policy."""
        policy = (
            self.stale_policy if requested_policy == "company" else requested_policy
        )
        validate_stale_policy(policy)
        return policy


class Catalog(Snapshot):
    """A snapshot of the product catalog, its vendor feeds and the shop request log."""

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table. ``feed_files`` is padded to its declared schema if some columns were never written."""
        df = super().__getitem__(name)
        if name == "feed_files" and "piece_of" not in df.columns:
            return df.unionByName(
                empty_table(self.spark, SCHEMAS[name]), allowMissingColumns=True
            )
        return df

    def files_in(self, folder: str, file_ids: Sequence[int] | None = None) -> DataFrame:
        """Return the files in 'inbox', 'done' or 'upload', optionally filtered to ``file_ids`` and their pieces."""
        files = self["feed_files"].filter(f"folder = {literal(folder)}")
        if file_ids is None:
            return files
        return files.filter(
            col("file_id").isin(list(file_ids)) | col("piece_of").isin(list(file_ids))
        )

    def last_done_files(self) -> DataFrame:
        """Return the files of the latest run in 'done', excluding source files that were split."""
        done_files = self.files_in("done").filter("is_split IS NOT TRUE")
        return done_files.filter(
            col("run_date") == done_files.selectExpr("max(run_date)").scalar()
        )

    def feed_rows(self) -> DataFrame:
        """Return the rows of all stored vendor files."""
        return repartition_if_needed(self["feed_rows"], ROW_KEY)

    def feed(self, files: DataFrame) -> Feed:
        """Return a feed of the given vendor files and their stored rows."""
        return Feed.select(files, self["feed_rows"])

    def inbox(self) -> Feed:
        """Return the feed for the import in progress."""
        return self.feed(self.files_in("inbox"))

    def main_company(self) -> Company:
        """Return the company with the lowest id, or a default company if there is none."""
        row = self._companies().orderBy("company_id").first()
        return Company(*row) if row else Company()

    def importing_company(self, company_id: int | None) -> Company:
        """Return the given company, or the main one if None. Vendors always quote in the main company's currency."""
        main_company = self.main_company()
        if company_id is None:
            return main_company
        row = self._companies().filter(f"company_id = {bigint(company_id)}").first()
        if not row:
            raise ValueError(f"there is no company {company_id}")
        return replace(Company(*row), currency=main_company.currency)

    def last_ids(self, *columns: str) -> dict[str, int]:
        """Return the maximum id in use for each id column, or 0 if there is none.

        Foreign keys are checked as well as primary keys. Otherwise a new variant could reuse the id of a
        deleted one and inherit its orphaned cost rows.
        """
        column_tables = [
            (column, table) for column in columns for table in ID_HOLDERS[column]
        ]
        max_id_dfs = []
        for table in dict.fromkeys(table for _, table in column_tables):
            map_args = ", ".join(
                f"'{column}', max({column})"
                for column, id_table in column_tables
                if id_table == table
            )
            max_id_dfs.append(
                self.get(table).selectExpr(
                    f"explode(map({map_args})) AS (id_column, id)"
                )
            )
        max_ids = aggregate(
            reduce(DataFrame.union, max_id_dfs),
            ["id_column"],
            id="greatest(max(id), 0)",
        )
        return dict(max_ids.collect())

    def _companies(self) -> DataFrame:
        return self.get("companies").selectExpr(
            "company_id", "currency", "stale_policy", "logo"
        )
