"""End-to-end jobs over the catalogue.

Each job takes input and output paths, writes its tables and reports under the output path,
overwriting those of any previous run, and returns its main result.
"""
