"""Decode a text detector's raw cells into bounding boxes, using array expressions within each image's row."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.numeric import sum_columns
from sluicebox.operators.media.images import SIDE_MULTIPLE

CELL_PIXELS = 4

# Box padding in pixels: the right margin, the bottom margin, and the total added to both width and height.
RIGHT_MARGIN, BOTTOM_MARGIN, GROWTH = 10, 15, 20

_CELL_FIELDS = ("y", "x", "score", "d0", "d1", "d2", "d3", "angle")


def detect_text_boxes(
    images_df: DataFrame,
    min_score: float = 0.7,
    max_overlap: float = 0.3,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Filter each image's boxes by score, apply non-maximum suppression and rescale to original image coordinates."""
    overlap_threshold = Fraction(str(max_overlap))

    def is_candidate(cell: Column) -> Column:
        return sum_columns(
            cell[field].cast("double") for field in _CELL_FIELDS
        ).isNotNull() & (cell["score"] >= min_score)

    def append_unless_suppressed(acc: Column, box: Column) -> Column:
        scaled_limit = _intersection_area(box, box) * overlap_threshold.numerator
        is_suppressed = F.exists(
            acc,
            lambda other: _intersection_area(box, other) * overlap_threshold.denominator
            > scaled_limit,
        )
        return F.when(is_suppressed, acc).otherwise(F.array_append(acc, box))

    candidates_df = images_df.withColumn(
        "boxes", F.sort_array(F.transform(F.filter("text_cells", is_candidate), _box))
    )
    selected_boxes = F.aggregate(
        "boxes", F.slice("boxes", 1, 0), append_unless_suppressed
    )
    boxes_df = candidates_df.select(
        "*", F.posexplode(selected_boxes).alias("place", "box")
    )
    coord_dims = {"x1": "width", "y1": "height", "x2": "width", "y2": "height"}
    return boxes_df.selectExpr(
        "file_path",
        "place + 1 AS box_no",
        "-box.weakness AS score",
        *(
            f"int(box.{coord} * {dim} div ({dim} - {dim} % {SIDE_MULTIPLE})) AS {coord}"
            for coord, dim in coord_dims.items()
        ),
        *carry,
    )


def _box(cell: Column, position: Column) -> Column:
    """Decode a cell into a box struct whose leading fields sort boxes by descending score."""
    cos = F.cos(cell["angle"])
    sin = F.sin(cell["angle"])
    x2 = (cell["x"] * float(CELL_PIXELS) + cos * cell["d1"] + sin * cell["d2"]).cast(
        "long"
    ) + RIGHT_MARGIN
    y2 = (cell["y"] * float(CELL_PIXELS) - sin * cell["d1"] + cos * cell["d2"]).cast(
        "long"
    ) + BOTTOM_MARGIN
    x1 = (x2 - (cell["d1"] + cell["d3"])).cast("long") - GROWTH
    y1 = (y2 - (cell["d0"] + cell["d2"])).cast("long") - GROWTH
    sort_keys = {
        "weakness": -cell["score"],
        "y": cell["y"],
        "x": cell["x"],
        "position": position,
    }
    return F.struct(
        *(
            value.alias(name)
            for name, value in {
                **sort_keys,
                "x1": x1,
                "y1": y1,
                "x2": x2,
                "y2": y2,
            }.items()
        )
    )


def _intersection_area(box_a: Column, box_b: Column) -> Column:
    """Return the intersection area of two boxes in pixels, treating coordinates as inclusive."""
    width, height = (
        F.greatest(
            F.least(box_a[f"{axis}2"], box_b[f"{axis}2"])
            - F.greatest(box_a[f"{axis}1"], box_b[f"{axis}1"])
            + 1,
            F.lit(0),
        )
        for axis in "xy"
    )
    return width * height
