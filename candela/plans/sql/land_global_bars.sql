SELECT * FROM gbars
