"""Named queries over a folder of input tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns a DataFrame. Jobs that write files put them in a fresh folder under the
session's shared checkpoint folder.
"""
