"""Column names shared across modules."""

ROW_ID = "row_id"
TARGET_ID = "target_id"
BLOCK = "date_block_num"
SHOP = "shop_id"
ITEM = "item_id"
PRICE = "item_price"
DAILY_UNITS = "item_cnt_day"
UNITS = "item_cnt"
NEXT_UNITS = "item_cnt_next_month"
FORECAST = "item_cnt_month"
SPLIT = "split"
FOLD = "fold"
MODEL = "model_name"
LABEL = "label"
PREDICTION = "prediction"
PREDICTIONS = "predictions"

PAIR = [SHOP, ITEM]
MONTH_KEY = [BLOCK, SHOP, ITEM]

# Fold value for holdout records, which must never be used for training.
HOLDOUT_FOLD = -1
