SELECT 'normal' AS scenario, 8.5::DOUBLE AS unemployment, 5::DOUBLE AS rate, 0::DOUBLE AS stress, 0::DOUBLE AS market,
       0::DOUBLE AS dollar_rise, 0::DOUBLE AS copper_fall
