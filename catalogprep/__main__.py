"""Command line: run one job over a data folder and save or show its result.

    python -m catalogprep build_training_set /data/catalog --out /shared/results/train
    python -m catalogprep --list

Two jobs also start from original files, and write all their outputs below the folder given:

    python -m catalogprep build_training_set --taxonomy tree.json --files 'catalog/*.csv' --out /shared/results/train
    python -m catalogprep crawl_to_detection_set --files 'crawl/*.csv' --store /shared/images --max-workers 10 \\
        --out /shared/results/boxes
"""

from __future__ import annotations

import argparse
import sys

from catalogprep.plans import (catalog_review, conflict_report, crawl_job, detection_images, detection_set, image_repair,
                               image_store, image_sync, keyed_images, keyed_products, labelled_images, labelling, models,
                               original_files, training_upsert)
from catalogprep.streaming import jobs as streaming

JOBS = {
    "build_training_set": labelling.training_rows,
    "label_conflict_matrix": conflict_report.label_conflict_matrix,
    "category_review_manifest": conflict_report.category_review_manifest,
    "labelled_image_set": labelled_images.labelled_image_set,
    "build_detection_set": detection_set.detection_set_rows,
    "crawl_to_detection_set": crawl_job.crawl_to_detection_set,
    "detection_image_set": detection_images.detection_image_set,
    "keyed_file_to_image_set": keyed_images.keyed_file_to_image_set,
    "repair_image_store": image_repair.repair_image_store,
    "validate_image_urls": image_sync.validate_image_urls,
    "sync_image_store": image_sync.sync_outcomes,
    "image_audit": image_store.image_audit,
    "store_usage_summary": image_store.store_usage_summary,
    "keyed_products": keyed_products.keyed_products,
    "product_review_manifest": catalog_review.product_review_manifest,
    "image_share_components": catalog_review.image_share_components,
    "training_set_upsert": training_upsert.training_set_upsert,
    "title_category_model": models.title_category_model,
    "stream_detection_boxes": streaming.stream_detection_boxes,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="catalogprep", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), help="job to run")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet (default: show 20 rows)")
    parser.add_argument("--master", default=None, help="Spark master when no cluster session is configured")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--files", help="CSV files to start from instead of a folder of tables")
    parser.add_argument("--taxonomy", help="taxonomy document (JSON) for build_training_set --files")
    parser.add_argument("--store", help="image folder for crawl_to_detection_set --files; missing images are fetched into it")
    parser.add_argument("--max-workers", type=int, default=crawl_job.MAX_WORKERS, help="most requests open at a time")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(f"{name:28} {(JOBS[name].__doc__ or '').strip().splitlines()[0] if JOBS[name].__doc__ else ''}")
        return 0
    from catalogprep.session import build_session
    if args.files:
        needed = {"build_training_set": args.taxonomy, "crawl_to_detection_set": args.store}
        if not needed.get(args.job) or not args.out:
            parser.error("--files needs build_training_set with --taxonomy, or crawl_to_detection_set with --store, and --out")
        spark = build_session(master=args.master or "local[*]")
        if args.job == "build_training_set":
            paths = original_files.train_from_paths(spark, args.taxonomy, args.files, args.out)
        else:
            paths = original_files.detect_from_paths(spark, args.files, args.store, args.out, max_workers=args.max_workers)
        print("\n".join(f"{name:20} {path}" for name, path in paths.items()))
        return 0
    if not args.data_dir:
        parser.error("data_dir is required")

    spark = build_session(master=args.master or "local[*]")
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
