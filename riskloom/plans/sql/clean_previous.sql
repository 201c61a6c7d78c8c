-- Earlier applications with NaN as null, and the amount asked for over the amount offered.
SELECT
    * REPLACE (
        IF(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity,
        IF(isnan(amt_application), NULL, amt_application) AS amt_application,
        IF(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
        IF(isnan(amt_down_payment), NULL, amt_down_payment) AS amt_down_payment,
        IF(isnan(amt_goods_price), NULL, amt_goods_price) AS amt_goods_price,
        IF(isnan(rate_down_payment), NULL, rate_down_payment) AS rate_down_payment,
        IF(isnan(cnt_payment), NULL, cnt_payment) AS cnt_payment
    ),
    IF(isnan(amt_application / (amt_credit + 0::DOUBLE)), NULL,
        amt_application / (amt_credit + 0::DOUBLE)) AS app_credit_perc
FROM previous_application
