SELECT * FROM l
