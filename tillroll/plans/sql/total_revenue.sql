SELECT sum(amount)::DOUBLE AS revenue FROM sales
