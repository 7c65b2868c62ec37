-- A feed extract read back: exactly the rows of the securities table.
SELECT * FROM securities
