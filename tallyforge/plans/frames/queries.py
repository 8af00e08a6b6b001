"""Frame queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyforge.operators.reshape import union_with_source_tag
from tallyforge.plans.frames import regions, segmentation
from tallyforge.sources.tables import read_table, table_path
from tallyforge.workspace import materialize, new_scratch_dir

IMAGE_TABLE = "image_files"
MERGE_DISTANCES = {"tight": segmentation.PLAYER_MERGE_DISTANCE, "wide": 20.0}


def frame_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the players in each annotated frame by clustering and score them against the ground-truth outlines."""
    output = new_scratch_dir(spark, "segmentation")
    segmentation.run_segmentation(spark, table_path(data_dir, IMAGE_TABLE), output)
    return read_table(spark, f"{output}/masks")
