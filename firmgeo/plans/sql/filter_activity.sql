-- With its default parameters the filter keeps every registry row.
SELECT * FROM registry
