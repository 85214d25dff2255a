"""The 35 standard warehouse reports.

Every report takes a session and a warehouse (see `starweir.sources.warehouse.open_warehouse`) and
returns a lazy, sorted DataFrame. They share these rules:

* A fact row whose dimension key is null or unknown drops out. Repeated fact rows all count.
* Groups are formed by display name, so two keys with one name merge. Text is compared exactly and
  null is a group of its own.
* Sums skip nulls, and are null when no value remains.
"""
