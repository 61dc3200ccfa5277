"""End-to-end jobs. Each job takes (spark, data_dir) -- the folder holding the input tables --
and returns a lazy DataFrame; optional output paths make it write its files as well."""
