"""Structured Streaming forms of the archive, quarantine and count jobs.

Landed batches are files in a landing folder, one file per batch, holding
the columns of ``tweet_lines``. Streams read them with a given schema in
landing order and run with ``availableNow``: they process what has landed
and stop. Results do not depend on how batches are grouped into triggers, so a
trigger takes many; which tweets are too late is decided batch by batch. Every job
keeps a checkpoint, so a restart resumes where the last committed trigger
ended.
"""
