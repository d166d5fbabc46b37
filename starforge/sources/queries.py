"""Ingestion jobs for a data directory's file tables. Rejected inputs are reported in `target`."""

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import GAME_COLUMNS, NaturalSource
from starforge.sinks.targets import open_folder, open_warehouse
from starforge.sources.files import land_and_list_files, to_file_list
from starforge.sources.tables import read_table
