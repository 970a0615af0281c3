SELECT * FROM postings AS renamed (
    Job_ID, Agency, Posting_Type, num_Of_Positions, Business_Title, Civil_Service_Title, Title_Code,
    Job_Category, Full_Time_Part_Time_indicator, Salary_Range_From, Salary_Range_To,
    Salary_Frequency, Work_Location, Division_Work_Unit, Job_Description, Minimum_Qual_Requirements,
    Preferred_Skills, Additional_Information, To_Apply, Hours_Shift, Work_Location_1,
    Recruitment_Contact, Residency_Requirement, Posting_Date, Post_Until, Posting_Updated,
    Process_Date
)
