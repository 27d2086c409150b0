"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import re
from types import SimpleNamespace

import pytest

from sightlake import runtime
from sightlake.plans.classify import detect_in_media
from sightlake.queries import boxes, detections, pictures, sales, staging, workspace

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan(spark, small_dir, capsys, configured):
    configured(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )

    def explain(query, mode="simple"):
        query(spark, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain


def named(query):
    return getattr(query, "__name__", None)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (boxes.box_labels, 0),
        (boxes.enrich_boxes, 1),
        (staging.validate_staging_files, 0),
        (staging.clean_detections, 1),
        (staging.new_records, 2),
        (detections.derived_column_audit, 0),
        (detections.related_object_flags, 1),
    ],
    ids=named,
)
def test_number_of_shuffles(plan, query, shuffles):
    assert len(re.findall(r"\bExchange ", plan(query))) == shuffles


@pytest.mark.parametrize(
    "query", [staging.clean_detections, detections.top_detections_by_class], ids=named
)
def test_window_group_limit_is_applied_before_shuffle(plan, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan(query))


def test_predicate_pushdown_and_column_pruning(plan):
    persons_plan = plan(detections.persons_by_video)
    assert "EqualTo(source_type,video), EqualTo(class_name,person)" in persons_plan
    assert (
        "struct<source_type:string,source_id:string,class_name:string>" in persons_plan
    )
    assert "EqualTo(status,Shipped)" in plan(sales.sales_by_product)
    assert not re.search("remark|center_x", plan(staging.cleaning_funnel))


def test_pixels_are_never_broadcast(plan):
    joins = re.findall(r"\w+Join .*", plan(pictures.box_mean_color))
    assert [join.split()[0] for join in joins if "Inner" in join] == ["SortMergeJoin"]
    assert all("LeftOuter, BuildRight" in join for join in joins if "Broadcast" in join)


def test_labels_are_not_passed_to_python_udf(plan):
    (udf_node,) = re.findall(r"ArrowEvalPython .*", plan(pictures.annotate_frames))
    assert "outlines" in udf_node and "labels" not in udf_node


def test_media_is_scanned_once_with_path_filter_pushdown(plan, settings):
    def explain_detection(mode):
        return plan(
            lambda spark, folder: detect_in_media(
                workspace.read_media(spark, folder), settings, mode
            )
        )

    assert explain_detection("all").count("FileScan") == 1
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]", explain_detection("images")
    )
    assert pushed_filters == "IsNotNull(file_path), StringStartsWith(file_path,images/)"


@pytest.mark.parametrize(
    "query",
    [
        boxes.enrich_boxes,
        staging.staging_csv_scan,
        staging.blocked_corrections,
        detections.derived_column_audit,
    ],
    ids=named,
)
def test_generated_methods_fit_jit_size_limit(plan, query):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(query, "codegen"))
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
