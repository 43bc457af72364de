"""Reading and writing: named Parquet tables, CSV and text outputs, JSON taxonomy and crawl exports, keyed files
read line by line, image folders, and bucketed tables that are updated one bucket at a time."""
