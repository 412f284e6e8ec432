"""Reading and writing tables: CSV upload files, the table store and JDBC databases."""
