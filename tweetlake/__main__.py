"""Command line: ``python -m tweetlake <job> <input> <output> [parameter]``.

Jobs: country_counts, language_counts, user_tweet_count <screen_name>,
user_hashtag_counts <screen_name>, hashtag_counts, hashtag_frequency <tag>,
hashtag_users <tag>, top_hashtags [k], top_count_levels [k], top_hashtags_from_table [k],
normalize_archive, archive_by_day, daily_count_files, clean_archives [second archive],
merge_archive [base table] (the output is a versioned tweet table; the base seeds its first version), ingest_files [files per run]
(ingests every unfinished file, resuming after a stop). The exit code is 0
only on success.
"""

from __future__ import annotations

import sys

USAGE = __doc__


def main(argv: list[str]) -> int:
    from tweetlake.plans.jobs import JOBS

    if len(argv) < 3 or argv[0] not in JOBS:
        sys.stderr.write(USAGE)
        return 2
    name, source, out, *rest = argv
    job = JOBS[name]
    args: list = []
    if rest:
        numeric = name.startswith("top_") or name == "ingest_files"
        args.append(int(rest[0]) if numeric else rest[0])
    from tweetlake.session import build_session

    spark = build_session(f"tweetlake-{name}")
    try:
        job(spark, source, out, *args)
    except Exception as exc:  # report any failure through the exit code
        sys.stderr.write(f"{name} failed: {exc}\n")
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
