"""Readers and writers: tables, text files, logs, dictionaries, crawl dumps and exports."""
